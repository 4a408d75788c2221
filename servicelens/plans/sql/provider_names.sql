SELECT c.provider_raw, p.provider AS canonical,
       p.provider NOT IN ('S/E', 'Nan', 'None', '', 'Serv. Internos', 'Serv.internos', '0', 'Servicio Interno') AS external,
       count(*)::BIGINT AS requests
FROM current_requests c JOIN provider_canon p ON p.provider_raw IS NOT DISTINCT FROM c.provider_raw
GROUP BY c.provider_raw, p.provider
