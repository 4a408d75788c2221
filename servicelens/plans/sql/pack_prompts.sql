SELECT (request_id // 30)::BIGINT AS batch_id,
       string_agg('ID:' || request_id || ' - ' || coalesce(description, 'None') || ' | ', '' ORDER BY request_id) AS reports,
       count(*)::BIGINT AS n_reports
FROM clean_requests GROUP BY request_id // 30
