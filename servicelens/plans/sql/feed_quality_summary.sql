SELECT feed_rows, requests, distinct_rows, feed_rows - distinct_rows AS exact_repeats, distinct_rows - requests AS superseded
FROM (SELECT (SELECT count(*) FROM service_requests)::BIGINT AS feed_rows,
             (SELECT count(DISTINCT request_id) FROM service_requests)::BIGINT AS requests,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM service_requests))::BIGINT AS distinct_rows)
