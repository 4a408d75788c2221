WITH grp AS (
    SELECT 'users' AS breakdown, user_name AS label, count(*) AS requests, sum(cost) AS spend,
           row_number() OVER (ORDER BY count(*) DESC, user_name) AS rn
    FROM default_view WHERE user_name IS NOT NULL GROUP BY user_name
    UNION ALL
    SELECT 'locations', location, count(*), sum(cost), row_number() OVER (ORDER BY count(*) DESC, location)
    FROM default_view WHERE location IS NOT NULL GROUP BY location
    UNION ALL
    SELECT 'urgency', urgency, count(*), sum(cost), 1 FROM default_view GROUP BY urgency
    UNION ALL
    SELECT 'providers', provider, count(*), sum(cost), row_number() OVER (ORDER BY count(*) DESC, provider)
    FROM default_view
    WHERE provider NOT IN ('S/E', 'Nan', 'None', '', 'Serv. Internos', 'Serv.internos', '0', 'Servicio Interno')
    GROUP BY provider
)
SELECT breakdown, label,
       CASE WHEN breakdown = 'providers' THEN requests::VARCHAR || ' serv. ($' || format('{:,.0f}', spend::DOUBLE) || ')'
            ELSE '$' || format('{:,.0f}', spend::DOUBLE) END AS text
FROM grp WHERE rn <= 10
