SELECT month_start, count(*)::BIGINT AS requests,
       coalesce(sum(cost), 0)::DECIMAL(29,4) AS spend,
       count(*) FILTER (WHERE urgency = 'Urgente')::BIGINT AS urgent,
       (count(*) FILTER (WHERE urgency = 'Urgente') * 100.0 / count(*))::DOUBLE AS urgent_pct,
       avg(repair_days)::DOUBLE AS mttr_days
FROM normalised
WHERE asset_class IN ('Maquinaria Agrícola', 'Maquinaria Pesada', 'Herramienta Agrícola', 'Instalaciones', 'Otros')
  AND year IS NOT NULL AND month_label IS NOT NULL AND location IS NOT NULL
GROUP BY ROLLUP (month_start)
