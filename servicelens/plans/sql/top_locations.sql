SELECT location, requests, spend, row_number() OVER (ORDER BY requests DESC, location)::INT AS rank
FROM (SELECT location, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
      FROM default_view WHERE location IS NOT NULL GROUP BY location)
ORDER BY requests DESC, location LIMIT 10
