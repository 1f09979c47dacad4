-- uses: delivered_ratings
WITH everything AS (
    SELECT product_id, score, ts, false AS is_added FROM ratings
    UNION ALL
    SELECT product_id, score, ts, true FROM delivered_ratings WHERE source = 'rating_lines'
)
SELECT product_id,
    CASE WHEN ts BETWEEN -62135596800 AND 253402300799
        THEN strftime(make_timestamp(ts * 1000000), '%Y%m')::INT END AS year_month,
    count(*) AS rating_count,
    count(*) FILTER (is_added) AS added_count,
    avg(score) FILTER (isfinite(score)) AS avg_score
FROM everything
GROUP BY ALL
