WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 85 * (one.size + other.size - common)
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = other_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id,
    doc_id = min(other_id) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
