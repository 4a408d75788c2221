WITH closings AS (
    SELECT unnest(generate_series(date_trunc('month', min(registered_at)), date_trunc('month', max(registered_at)),
                                  INTERVAL 1 MONTH)) AS m
    FROM service_requests
),
closing_versions AS (
    SELECT c.m, s.request_id, max(s.updated_at) AS updated_at
    FROM closings c JOIN service_requests s ON s.updated_at < c.m + INTERVAL 1 MONTH
    GROUP BY c.m, s.request_id
),
closing_rows AS (
    SELECT DISTINCT v.m, s.request_id, regexp_replace(s.cost, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS c
    FROM closing_versions v
    JOIN service_requests s USING (request_id, updated_at)
    JOIN locations USING (location_id)
    JOIN categories USING (category_id)
    JOIN employees r ON r.employee_id = s.reporter_id
    JOIN employees o ON o.employee_id = s.owner_id
    JOIN user_accounts u ON u.user_id = s.user_id
    JOIN employees e ON e.employee_id = u.employee_id
    WHERE date_trunc('month', s.registered_at) = v.m
),
closed AS (
    SELECT m::DATE AS month_start, count(*) AS n,
           sum(coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                             THEN try_cast(c AS DECIMAL(19,4)) END, 0)) AS spend
    FROM closing_rows GROUP BY m
),
corrected AS (
    SELECT month_start, count(*) AS n, sum(cost) AS spend FROM clean_requests
    WHERE month_start IS NOT NULL GROUP BY month_start
)
SELECT month_start, coalesce(t.n, 0)::BIGINT AS requests_then, coalesce(t.spend, 0)::DECIMAL(29,4) AS spend_then,
       coalesce(n.n, 0)::BIGINT AS requests_now, coalesce(n.spend, 0)::DECIMAL(29,4) AS spend_now
FROM closed t FULL JOIN corrected n USING (month_start)
