SELECT request_id, machine_id, prev_request_id,
       floor((epoch_us(registered_at) - epoch_us(prev_at)) / 3600000000)::BIGINT AS gap_hours
FROM (
    SELECT request_id, machine_id, registered_at,
           lag(request_id) OVER w AS prev_request_id, lag(registered_at) OVER w AS prev_at
    FROM current_requests
    WHERE registered_at IS NOT NULL AND machine_id IN (SELECT machine_id FROM machines)
    WINDOW w AS (PARTITION BY machine_id ORDER BY registered_at, request_id)
) WHERE prev_request_id IS NOT NULL AND epoch_us(registered_at) - epoch_us(prev_at) <= 720 * 3600000000
