WITH rt AS (
    SELECT batch_id, called_at, reply, error,
           regexp_replace(replace(replace(reply, '```json', ''), '```', ''), '^[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM model_replies
),
rv AS (
    SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM rt
),
rp AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok,
           CASE WHEN json_type(j, '$."Categorías"') = 'OBJECT' THEN json_extract(j, '$."Categorías"') END AS cats,
           CASE WHEN json_type(j, '$."Asignaciones"') = 'OBJECT' THEN json_extract(j, '$."Asignaciones"') END AS asg
    FROM rv
),
chosen AS (
    SELECT batch_id, cats, asg FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY called_at DESC) AS rn FROM rp WHERE ok
    ) WHERE rn = 1
),
claims AS (
    SELECT c.batch_id, e.key AS category,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT') THEN e.value::BIGINT END AS claimed
    FROM chosen c, json_each(c.cats) e
),
lists AS (
    SELECT c.batch_id, e.key AS category, CASE WHEN e.type = 'ARRAY' THEN e.value END AS items
    FROM chosen c, json_each(c.asg) e
),
entries AS (
    SELECT l.batch_id, l.category, x.key::INT AS pos,
           CASE WHEN x.type IN ('BIGINT', 'UBIGINT') THEN x.value::BIGINT
                WHEN x.type = 'VARCHAR' AND regexp_full_match(x.value ->> '$', '[0-9]+') THEN try_cast(x.value ->> '$' AS BIGINT) END AS request_id
    FROM lists l, json_each(l.items) x
    WHERE l.items IS NOT NULL
)
SELECT batch_id, category, pos, request_id FROM entries
