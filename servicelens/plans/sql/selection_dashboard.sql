WITH selected AS (
    SELECT * FROM normalised
    WHERE year IN (SELECT DISTINCT year FROM clean_requests WHERE year IS NOT NULL ORDER BY year DESC LIMIT 2)
      AND asset_class IN ('Maquinaria Agrícola', 'Maquinaria Pesada') AND location IS NOT NULL
)
SELECT 'total' AS section, 1::INT AS position, NULL::VARCHAR AS label, count(*)::BIGINT AS requests,
       coalesce(sum(cost), 0)::DECIMAL(29,4) AS spend,
       CASE WHEN count(*) = 0 THEN 0 ELSE count(*) FILTER (WHERE urgency = 'Urgente') * 100.0 / count(*) END::DOUBLE AS urgent_pct,
       CASE WHEN count(*) = 0 THEN 0 ELSE avg(repair_days) END::DOUBLE AS mttr_days
FROM selected
UNION ALL
SELECT 'months', row_number() OVER (ORDER BY month_start)::INT, month_label, count(*)::BIGINT, sum(cost)::DECIMAL(29,4), NULL, NULL
FROM selected GROUP BY month_start, month_label
UNION ALL
SELECT 'urgency', CASE urgency WHEN 'Baja' THEN 1 WHEN 'Media' THEN 2 WHEN 'Urgente' THEN 3 WHEN 'S/E' THEN 4 END::INT,
       urgency, count(*)::BIGINT, sum(cost)::DECIMAL(29,4), NULL, NULL
FROM selected GROUP BY urgency
UNION ALL
SELECT * FROM (SELECT 'users', row_number() OVER (ORDER BY count(*) DESC, user_name)::INT AS position, user_name, count(*)::BIGINT,
                      sum(cost)::DECIMAL(29,4), NULL, NULL
               FROM selected WHERE user_name IS NOT NULL GROUP BY user_name) WHERE position <= 10
UNION ALL
SELECT * FROM (SELECT 'machines', row_number() OVER (ORDER BY count(*) DESC, machine)::INT AS position, machine, count(*)::BIGINT,
                      sum(cost)::DECIMAL(29,4), NULL, NULL
               FROM selected WHERE machine IS NOT NULL GROUP BY machine) WHERE position <= 10
UNION ALL
SELECT * FROM (SELECT 'locations', row_number() OVER (ORDER BY count(*) DESC, location)::INT AS position, location, count(*)::BIGINT,
                      sum(cost)::DECIMAL(29,4), NULL, NULL
               FROM selected WHERE location IS NOT NULL GROUP BY location) WHERE position <= 10
UNION ALL
SELECT * FROM (SELECT 'providers', row_number() OVER (ORDER BY count(*) DESC, provider)::INT AS position, provider, count(*)::BIGINT,
                      sum(cost)::DECIMAL(29,4), NULL, NULL
               FROM selected WHERE provider IS NOT NULL
                 AND provider NOT IN ('S/E', 'Nan', 'None', '', 'Serv. Internos', 'Serv.internos', '0', 'Servicio Interno') GROUP BY provider) WHERE position <= 10
