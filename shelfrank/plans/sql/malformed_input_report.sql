-- uses: raw_records
SELECT source, record_id,
    CASE
        WHEN raw IS NULL OR regexp_full_match(raw, '[\x00-\x20]*') THEN 'empty'
        WHEN len(fields) < if(source = 'product_lines', 7, 4) THEN 'too_few_fields'
        WHEN integers[1] IS NULL THEN 'bad_id'
        WHEN source = 'product_lines' THEN NULL
        WHEN integers[2] IS NULL THEN 'bad_id'
        WHEN scores[3] IS NULL THEN 'bad_score'
        WHEN integers[4] IS NULL THEN 'bad_ts'
    END AS reason,
    raw
FROM raw_records
WHERE reason IS NOT NULL
