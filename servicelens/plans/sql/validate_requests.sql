WITH v AS (
    SELECT r.*, s._s, s._d, s._c,
           l.location_id AS loc_ok, c.category_id AS cat_ok, rep.employee_id AS rep_ok, own.employee_id AS own_ok,
           ua.user_id AS user_ok, ua.employee_id AS acct_emp, ue.employee_id AS acct_emp_ok
    FROM current_requests r
    JOIN (SELECT request_id,
            regexp_replace(serviced_at, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _s,
            regexp_replace(delivered_at, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _d,
            regexp_replace(cost, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS _c
          FROM current_requests) s USING (request_id)
    LEFT JOIN locations l ON l.location_id = r.location_id
    LEFT JOIN categories c ON c.category_id = r.category_id
    LEFT JOIN employees rep ON rep.employee_id = r.reporter_id
    LEFT JOIN employees own ON own.employee_id = r.owner_id
    LEFT JOIN user_accounts ua ON ua.user_id = r.user_id
    LEFT JOIN employees ue ON ue.employee_id = ua.employee_id
),
p AS (
    SELECT *,
        CASE WHEN regexp_full_match(_s, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?')
                  THEN try_strptime(_s, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
             WHEN regexp_full_match(_s, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                  THEN try_strptime(_s, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS s_ts,
        CASE WHEN regexp_full_match(_d, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?')
                  THEN try_strptime(_d, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
             WHEN regexp_full_match(_d, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                  THEN try_strptime(_d, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS d_ts,
        CASE WHEN regexp_full_match(_c, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(_c AS DECIMAL(19,4)) END AS c_val
    FROM v
)
SELECT request_id, 'missing_location' AS problem, location_id::VARCHAR AS value FROM p WHERE loc_ok IS NULL
UNION ALL SELECT request_id, 'missing_reporter', reporter_id::VARCHAR FROM p WHERE rep_ok IS NULL
UNION ALL SELECT request_id, 'missing_category', category_id::VARCHAR FROM p WHERE cat_ok IS NULL
UNION ALL SELECT request_id, 'missing_owner', owner_id::VARCHAR FROM p WHERE own_ok IS NULL
UNION ALL SELECT request_id, 'missing_user',
       CASE WHEN user_id IS NULL THEN NULL WHEN user_ok IS NULL THEN user_id::VARCHAR ELSE acct_emp::VARCHAR END
       FROM p WHERE user_ok IS NULL OR acct_emp_ok IS NULL
UNION ALL SELECT request_id, 'bad_serviced_at', serviced_at FROM p WHERE serviced_at IS NOT NULL AND s_ts IS NULL
UNION ALL SELECT request_id, 'bad_delivered_at', delivered_at FROM p WHERE delivered_at IS NOT NULL AND d_ts IS NULL
UNION ALL SELECT request_id, 'bad_cost', cost FROM p WHERE cost IS NOT NULL AND c_val IS NULL
UNION ALL SELECT request_id, 'no_registered_at', NULL FROM p WHERE registered_at IS NULL
UNION ALL SELECT request_id, 'delivered_before_service', delivered_at FROM p WHERE d_ts < s_ts
