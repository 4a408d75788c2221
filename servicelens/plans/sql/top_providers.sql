SELECT provider, requests, spend, row_number() OVER (ORDER BY requests DESC, provider)::INT AS rank
FROM (SELECT provider, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
      FROM default_view
      WHERE provider NOT IN ('S/E', 'Nan', 'None', '', 'Serv. Internos', 'Serv.internos', '0', 'Servicio Interno')
      GROUP BY provider)
ORDER BY requests DESC, provider LIMIT 10
