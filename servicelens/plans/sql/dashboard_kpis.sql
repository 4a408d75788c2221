SELECT count(*)::BIGINT AS requests,
       coalesce(sum(cost), 0)::DECIMAL(29,4) AS spend,
       count(*) FILTER (WHERE urgency = 'Urgente')::BIGINT AS urgent,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE urgency = 'Urgente') * 100.0 / count(*) END::DOUBLE AS urgent_pct,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(repair_days) END::DOUBLE AS mttr_days
FROM default_view
