-- uses: raw_records
SELECT record_id AS line_no, integers[1] AS product_id, fields[2] AS name,
    fields[5] AS image_url, fields[6] AS categories, fields[7] AS tags
FROM raw_records
WHERE source = 'product_lines' AND len(fields) >= 7 AND integers[1] IS NOT NULL
