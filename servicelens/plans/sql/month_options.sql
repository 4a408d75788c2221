SELECT month_label, min(month_start) AS month_start FROM clean_requests
WHERE year = (SELECT max(year) FROM clean_requests) AND month_label IS NOT NULL
GROUP BY month_label ORDER BY month_start
