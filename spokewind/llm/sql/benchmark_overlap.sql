WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT id::VARCHAR AS item_id, words[place:place + 12] AS passage
    FROM split, generate_series(1, greatest(len(words) - 12, 1)) AS places(place)
    WHERE is_item AND len(words) > 0
),
ahead AS (
    SELECT id, place,
        list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE NOT is_item)
),
hits AS (
    SELECT id, item_id, unnest(range(place, place + len(passage))) AS place
    FROM (SELECT id, place, words[1:width] AS passage FROM ahead, (SELECT DISTINCT len(passage) AS width FROM windows))
    JOIN windows USING (passage)
),
totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
