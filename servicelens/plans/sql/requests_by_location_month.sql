SELECT location, month_start, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
FROM clean_requests WHERE location IS NOT NULL AND month_start IS NOT NULL GROUP BY location, month_start
