SELECT owner, count(*)::BIGINT AS requests, count(*) FILTER (WHERE delivered_at IS NULL)::BIGINT AS undelivered,
       sum(cost)::DECIMAL(29,4) AS spend, avg(repair_days)::DOUBLE AS mttr_days
FROM clean_requests WHERE owner IS NOT NULL GROUP BY owner
