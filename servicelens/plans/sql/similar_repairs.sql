WITH worded AS (
    SELECT request_id, delivered_at, repair_days, cost,
           list_sort(list_distinct(regexp_extract_all(strip_accents(lower(description)), '[\p{L}\p{N}]+'))) AS words
    FROM clean_requests WHERE description IS NOT NULL
),
open_words AS (
    SELECT DISTINCT words, unnest(words) AS word FROM worded WHERE delivered_at IS NULL
),
delivered_words AS (
    SELECT DISTINCT words, unnest(words) AS word FROM worded WHERE delivered_at IS NOT NULL
),
pairs AS (
    SELECT o.words, d.words AS other, count(*) AS shared
    FROM open_words o JOIN delivered_words d USING (word) GROUP BY ALL
),
scored AS (
    SELECT words, other, shared / (len(words) + len(other) - shared) AS similarity FROM pairs
    QUALIFY rank() OVER (PARTITION BY words ORDER BY similarity DESC) <= 5
),
ranked AS (
    SELECT s.words, s.similarity, w.request_id AS similar_id, w.repair_days, w.cost,
           row_number() OVER (PARTITION BY s.words ORDER BY s.similarity DESC, w.request_id DESC)::INT AS rank
    FROM scored s JOIN worded w ON w.words = s.other AND w.delivered_at IS NOT NULL
    QUALIFY rank <= 5
)
SELECT o.request_id, r.rank, r.similar_id, r.similarity, r.repair_days, r.cost
FROM worded o JOIN ranked r USING (words) WHERE o.delivered_at IS NULL
