SELECT facility, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend, avg(repair_days)::DOUBLE AS mttr_days
FROM clean_requests WHERE facility IS NOT NULL GROUP BY facility
