SELECT requests::VARCHAR AS requests_label,
       '$' || format('{:,.0f}', spend::DOUBLE) AS spend_label,
       format('{:.1f}', urgent_pct) || '%' AS urgent_pct_label,
       format('{:.1f}', mttr_days) || ' días' AS mttr_label
FROM (SELECT count(*)::BIGINT AS requests, coalesce(sum(cost), 0) AS spend,
             CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE urgency = 'Urgente') * 100.0 / count(*) END AS urgent_pct,
             CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(repair_days) END AS mttr_days
      FROM default_view)
