SELECT user_name, requests, spend, row_number() OVER (ORDER BY requests DESC, user_name)::INT AS rank
FROM (SELECT user_name, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
      FROM default_view WHERE user_name IS NOT NULL GROUP BY user_name)
ORDER BY requests DESC, user_name LIMIT 10
