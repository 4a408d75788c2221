SELECT month_start, month_label, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
FROM default_view GROUP BY month_start, month_label ORDER BY month_start
