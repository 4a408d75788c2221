SELECT urgency,
       CASE urgency WHEN 'Baja' THEN 1 WHEN 'Media' THEN 2 WHEN 'Urgente' THEN 3 WHEN 'S/E' THEN 4 END::INT AS level_order,
       count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
FROM default_view GROUP BY urgency ORDER BY level_order
