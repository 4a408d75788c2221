WITH rep AS (
    SELECT request_id::VARCHAR AS c1, folio AS c2, location AS c3, reporter AS c4, category AS c5, machine AS c6,
           CASE WHEN hour_meter IS NULL THEN NULL ELSE hour_meter::VARCHAR END AS c7,
           strftime(serviced_at, '%d-%m-%Y') AS c8, strftime(delivered_at, '%d-%m-%Y') AS c9,
           urgency_raw AS c10, owner AS c11, cost::DECIMAL(19,4)::VARCHAR AS c12, service_type AS c13,
           provider_raw AS c14, description AS c15, status AS c16
    FROM default_view
),
m AS (
    SELECT max(length(c1)) m1, max(length(c2)) m2, max(length(c3)) m3, max(length(c4)) m4, max(length(c5)) m5,
           max(length(c6)) m6, max(length(c7)) m7, max(length(c8)) m8, max(length(c9)) m9, max(length(c10)) m10,
           max(length(c11)) m11, max(length(c12)) m12, max(length(c13)) m13, max(length(c14)) m14,
           max(length(c15)) m15, max(length(c16)) m16
    FROM rep
),
cols AS (
    SELECT * FROM (VALUES
        ('ID Solicitud', 1), ('Folio', 2), ('Ubicación', 3), ('Empleado Reporta', 4), ('Categoría', 5),
        ('No.Económico', 6), ('Horometro', 7), ('Fecha Reparación', 8), ('Fecha Entrega', 9),
        ('Grado de Urgencia', 10), ('Responsable', 11), ('Costo Aproximado', 12), ('Tipo de Servicio', 13),
        ('Reparado Por', 14), ('Descripción del Problema', 15), ('Estatus de la Solicitud', 16)
    ) t("column", position)
),
longest AS (
    SELECT c."column", c.position,
           [m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, m13, m14, m15, m16][c.position] AS longest
    FROM cols c, m
)
SELECT "column", position::INT AS position,
       least(CASE WHEN longest IS NULL THEN length("column") + 5 ELSE greatest(longest, length("column")) + 3 END, 40)::INT AS width
FROM longest
