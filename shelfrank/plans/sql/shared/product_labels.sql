WITH pieces AS (
    SELECT product_id, 'category' AS kind, unnest(string_split(categories, '|')) AS piece
    FROM products
    UNION ALL SELECT product_id, 'tag', unnest(string_split(tags, '|')) FROM products
)
SELECT DISTINCT product_id, kind,
    lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS label
FROM pieces
WHERE label <> ''
