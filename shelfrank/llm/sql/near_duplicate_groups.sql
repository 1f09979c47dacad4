WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
),
sizes AS (SELECT DISTINCT doc_id, size FROM sized)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = component_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
