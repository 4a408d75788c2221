-- Cleaned request tables in DuckDB SQL, as common table expressions that the
-- per-query reference SQL builds on.  Views named like the source tables must
-- exist.  This states what the Spark jobs compute, independently of Spark.
current_requests AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS _rn
        FROM service_requests
    ) WHERE _rn = 1
),
people AS (
    SELECT employee_id, first_name || ' ' || last_name AS person FROM employees
),
wide_requests AS (
    SELECT r.request_id, r.folio, r.registered_at, r.registered_time,
           l.name AS location, rep.person AS reporter,
           c.classification || ' ' || c.name AS category,
           m.asset_no || ' ' || m.specification AS machine,
           r.hour_meter, r.serviced_at, r.delivered_at, r.urgency_raw,
           own.person AS owner, r.cost, r.service_type, rpr.person AS repairer,
           r.provider_raw, r.description, r.status, usr.person AS user_name,
           f.name AS facility, r.assigned
    FROM current_requests r
    JOIN locations l ON l.location_id = r.location_id
    JOIN people rep ON rep.employee_id = r.reporter_id
    JOIN categories c ON c.category_id = r.category_id
    LEFT JOIN machines m ON m.machine_id = r.machine_id
    JOIN people own ON own.employee_id = r.owner_id
    LEFT JOIN people rpr ON rpr.employee_id = r.repairer_id
    JOIN user_accounts ua ON ua.user_id = r.user_id
    JOIN people usr ON usr.employee_id = ua.employee_id
    LEFT JOIN facilities f ON f.facility_id = r.facility_id
),
stripped AS (
    SELECT *,
        regexp_replace(serviced_at, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _s,
        regexp_replace(delivered_at, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _d,
        regexp_replace(cost, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _c
    FROM wide_requests
),
parsed AS (
    SELECT * EXCLUDE (serviced_at, delivered_at, cost, _s, _d, _c),
        CASE WHEN regexp_full_match(_s, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?')
                  THEN try_strptime(_s, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
             WHEN regexp_full_match(_s, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                  THEN try_strptime(_s, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS serviced_at,
        CASE WHEN regexp_full_match(_d, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?')
                  THEN try_strptime(_d, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
             WHEN regexp_full_match(_d, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                  THEN try_strptime(_d, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS delivered_at,
        coalesce(CASE WHEN regexp_full_match(_c, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      THEN try_cast(_c AS DECIMAL(19,4)) END, 0::DECIMAL(19,4)) AS cost,
        upper(coalesce(category, 'None')) AS _cat
    FROM stripped
),
clean_requests AS (
    SELECT request_id, folio, registered_at, registered_time, location, reporter, category, machine,
           hour_meter, serviced_at, delivered_at, urgency_raw, owner, cost, service_type, repairer,
           provider_raw, description, status, user_name, facility, assigned,
           CASE WHEN floor((epoch_us(delivered_at) - epoch_us(serviced_at)) / 86400000000) < 0 THEN 0
                ELSE floor((epoch_us(delivered_at) - epoch_us(serviced_at)) / 86400000000) END::BIGINT AS repair_days,
           year(registered_at)::INT AS year,
           strftime(registered_at, '%b-%y') AS month_label,
           date_trunc('month', registered_at)::DATE AS month_start,
           CASE WHEN (contains(_cat, 'AGRICOLA') OR contains(_cat, 'AGRÍCOLA')) AND contains(_cat, 'MAQUINARIA') THEN 'Maquinaria Agrícola'
                WHEN (contains(_cat, 'AGRICOLA') OR contains(_cat, 'AGRÍCOLA')) AND contains(_cat, 'HERRAMIENTA') THEN 'Herramienta Agrícola'
                WHEN contains(_cat, 'PESADA') THEN 'Maquinaria Pesada'
                WHEN contains(_cat, 'INSTALACION') OR contains(_cat, 'INSTALACIÓN') THEN 'Instalaciones'
                ELSE 'Otros' END AS asset_class
    FROM parsed
),
provider_keys AS (
    SELECT DISTINCT provider_raw,
        coalesce(lower(regexp_replace(replace(provider_raw, ',', ''), '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'none') AS pkey
    FROM service_requests
),
provider_canon AS (
    SELECT k.provider_raw, coalesce(a.canonical, array_to_string(list_transform(
               regexp_extract_all(k.pkey, '(\p{L}+|\P{L}+)', 1),
               lambda x: CASE WHEN left(x, 1) = 'ß' THEN 'Ss' ELSE upper(left(x, 1)) END || lower(substr(x, 2))), '')) AS provider
    FROM provider_keys k LEFT JOIN provider_aliases a ON a.alias = k.pkey
),
normalised AS (
    SELECT c.*,
        coalesce(CASE upper(regexp_replace(c.urgency_raw, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                     WHEN 'URGENTE' THEN 'Urgente' WHEN 'ALTA' THEN 'Urgente'
                     WHEN 'MEDIO' THEN 'Media' WHEN 'BAJO' THEN 'Baja' END, 'S/E') AS urgency,
        p.provider
    FROM clean_requests c LEFT JOIN provider_canon p ON p.provider_raw IS NOT DISTINCT FROM c.provider_raw
),
default_view AS (
    SELECT * FROM normalised
    WHERE year = (SELECT max(year) FROM clean_requests)
      AND asset_class IN ('Maquinaria Agrícola', 'Maquinaria Pesada', 'Herramienta Agrícola', 'Instalaciones')
      AND location IS NOT NULL
)
