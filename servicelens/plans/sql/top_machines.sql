SELECT machine, requests, spend, row_number() OVER (ORDER BY requests DESC, machine)::INT AS rank
FROM (SELECT machine, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
      FROM default_view WHERE machine IS NOT NULL GROUP BY machine)
ORDER BY requests DESC, machine LIMIT 10
