SELECT month_start, asset_class, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
FROM clean_requests WHERE month_start IS NOT NULL GROUP BY month_start, asset_class
