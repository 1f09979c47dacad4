WITH entries AS (
    SELECT try_cast(list_key[8:] AS BIGINT) AS user_id,
        unnest(entries) AS entry, generate_subscripts(entries, 1) AS pos
    FROM history_lists
    WHERE list_key = 'userId:' || try_cast(list_key[8:] AS BIGINT)
), split AS (
    SELECT *, [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        FOR f IN string_split(entry, ':')] AS fields
    FROM entries
)
SELECT user_id, pos::INT AS pos,
    try_cast(fields[1] AS BIGINT) AS product_id, try_cast(fields[2] AS DOUBLE) AS score
FROM split
WHERE product_id IS NOT NULL AND isfinite(score)
    AND regexp_full_match(fields[1], '[+-]?[0-9]+')
    AND regexp_full_match(fields[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
