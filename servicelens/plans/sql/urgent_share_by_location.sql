SELECT location, count(*)::BIGINT AS requests, count(*) FILTER (WHERE urgency = 'Urgente')::BIGINT AS urgent,
       (count(*) FILTER (WHERE urgency = 'Urgente') * 100.0 / count(*))::DOUBLE AS urgent_pct
FROM normalised WHERE location IS NOT NULL GROUP BY location
