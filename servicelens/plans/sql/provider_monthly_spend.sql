SELECT provider, month_start, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
FROM normalised
WHERE month_start IS NOT NULL
  AND provider NOT IN ('S/E', 'Nan', 'None', '', 'Serv. Internos', 'Serv.internos', '0', 'Servicio Interno')
GROUP BY provider, month_start
