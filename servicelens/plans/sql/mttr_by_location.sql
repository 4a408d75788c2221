SELECT location, count(*)::BIGINT AS requests, count(repair_days)::BIGINT AS repaired,
       avg(repair_days)::DOUBLE AS mttr_days, max(repair_days)::BIGINT AS max_days
FROM clean_requests WHERE location IS NOT NULL GROUP BY location
