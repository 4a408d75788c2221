WITH located AS (
    SELECT location, month_start, registered_at, delivered_at FROM clean_requests
    WHERE location IS NOT NULL AND registered_at IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS m FROM located
)
SELECT location, m AS month_start,
       count(*) FILTER (WHERE month_start = m)::BIGINT AS registered,
       count(*) FILTER (WHERE delivered_at >= m AND delivered_at < m + INTERVAL 1 MONTH)::BIGINT AS delivered,
       count(*) FILTER (WHERE registered_at < m + INTERVAL 1 MONTH
                        AND (delivered_at IS NULL OR delivered_at >= m + INTERVAL 1 MONTH))::BIGINT AS open_at_end
FROM located, months
GROUP BY location, m
HAVING registered > 0 OR delivered > 0 OR open_at_end > 0
