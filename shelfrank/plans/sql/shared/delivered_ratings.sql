-- The well-formed rating lines and rating messages.
-- uses: raw_records
SELECT source, record_id, integers[1] AS user_id, integers[2] AS product_id,
    scores[3] AS score, integers[4] AS ts
FROM raw_records
WHERE source <> 'product_lines'
    AND user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL
