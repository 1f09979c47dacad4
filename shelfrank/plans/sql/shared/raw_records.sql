-- Every raw text record, split into trimmed fields, with each field as an integer and as a score.
WITH texts AS (
    SELECT 'product_lines' AS source, line_no AS record_id, line AS raw, '^' AS separator
    FROM product_lines
    UNION ALL SELECT 'rating_lines', line_no, line, ',' FROM rating_lines
    UNION ALL SELECT 'rating_messages', message_id, payload, '|' FROM rating_messages
)
SELECT
    source,
    record_id,
    raw,
    [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        FOR f IN string_split(raw, separator)] AS fields,
    [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL)
        FOR f IN fields] AS integers,
    [if(regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
        FOR f IN fields] AS scores
FROM texts
