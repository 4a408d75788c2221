SELECT month_start, urgency, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend
FROM normalised WHERE month_start IS NOT NULL GROUP BY month_start, urgency
