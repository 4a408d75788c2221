SELECT urgency_raw,
       coalesce(CASE upper(regexp_replace(urgency_raw, '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                WHEN 'URGENTE' THEN 'Urgente' WHEN 'ALTA' THEN 'Urgente'
                WHEN 'MEDIO' THEN 'Media' WHEN 'BAJO' THEN 'Baja' END, 'S/E') AS level,
       count(*)::BIGINT AS requests
FROM current_requests GROUP BY urgency_raw
