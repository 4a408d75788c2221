SELECT category, asset_class, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
FROM clean_requests WHERE category IS NOT NULL GROUP BY category, asset_class
