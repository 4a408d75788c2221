WITH spaces AS (
    SELECT string_agg(chr(c::INT), '') AS chars
    FROM (SELECT unnest([9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288]
                        || range(8192, 8203)) AS c)
),
typed AS (
    SELECT machine_id, trim(serviced_at, chars) AS s, trim(delivered_at, chars) AS d
    FROM current_requests, spaces
    WHERE machine_id IN (SELECT machine_id FROM machines)
),
repairs AS (
    SELECT row_number() OVER () AS repair, machine_id,
        CASE WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?')
                  THEN try_strptime(s, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
             WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                  THEN try_strptime(s, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS t0,
        CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?')
                  THEN try_strptime(d, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
             WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                  THEN try_strptime(d, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS t1
    FROM typed
),
-- Between two neighbouring points in time at which a repair starts or ends, or a month begins, nothing changes.
points AS (
    SELECT machine_id, t0 AS t FROM repairs WHERE t0 < t1
    UNION SELECT machine_id, t1 FROM repairs WHERE t0 < t1
    UNION SELECT machine_id, unnest(range(date_trunc('month', t0) + INTERVAL 1 MONTH, t1, INTERVAL 1 MONTH))
    FROM repairs WHERE t0 < t1
),
stretches AS (
    SELECT machine_id, t, lead(t) OVER (PARTITION BY machine_id ORDER BY t) AS until FROM points
),
down AS (
    SELECT s.machine_id, date_trunc('month', s.t)::DATE AS month_start, s.t, s.until, r.repair
    FROM stretches s JOIN repairs r ON r.machine_id = s.machine_id AND r.t0 <= s.t AND s.until <= r.t1
)
SELECT machine_id, month_start, sum(repairs)::BIGINT AS repairs, sum(seconds)::BIGINT AS down_seconds,
       sum(seconds) * 100.0 / (day(last_day(month_start)) * 86400) AS down_pct
FROM (
    SELECT machine_id, month_start, count(DISTINCT repair) AS repairs, 0 AS seconds FROM down GROUP BY ALL
    UNION ALL
    SELECT machine_id, month_start, 0, sum(epoch(until - t)) FROM (
        SELECT DISTINCT machine_id, month_start, t, until FROM down) GROUP BY ALL
) GROUP BY machine_id, month_start
