WITH split AS (
    SELECT is_item, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), onward AS (
    SELECT is_item, id, n, place,
        list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS next_words
    FROM (
        SELECT *, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    )
), windows AS (
    SELECT DISTINCT id AS item_id, next_words AS phrase FROM onward
    WHERE is_item AND len(next_words) = least(n, 10)
), phrases AS (
    SELECT id AS doc_id, place, next_words[:width] AS phrase
    FROM onward JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(next_words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS place
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON hits.doc_id = id WHERE NOT is_item
