SELECT reporter, requests, spend, row_number() OVER (ORDER BY requests DESC, reporter)::INT AS rank
FROM (SELECT reporter, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
      FROM default_view WHERE reporter IS NOT NULL GROUP BY reporter)
ORDER BY requests DESC, reporter LIMIT 10
