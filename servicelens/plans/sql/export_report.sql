SELECT request_id::VARCHAR AS "ID Solicitud", folio AS "Folio", location AS "Ubicación", reporter AS "Empleado Reporta",
       category AS "Categoría", machine AS "No.Económico",
       CASE WHEN hour_meter IS NULL THEN NULL ELSE hour_meter::VARCHAR END AS "Horometro",
       strftime(serviced_at, '%d-%m-%Y') AS "Fecha Reparación", strftime(delivered_at, '%d-%m-%Y') AS "Fecha Entrega",
       urgency_raw AS "Grado de Urgencia", owner AS "Responsable", cost::DECIMAL(19,4)::VARCHAR AS "Costo Aproximado",
       service_type AS "Tipo de Servicio", provider_raw AS "Reparado Por", description AS "Descripción del Problema",
       status AS "Estatus de la Solicitud"
FROM default_view
