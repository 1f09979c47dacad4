WITH windowed AS (
    SELECT *, ts - (ts % 21600 + 21600) % 21600 - 21600 * unnest([0, 1, 2, 3]) AS window_start
    FROM rating_events
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT AS pos,
    product_id, count(*) AS rating_count, count(*) FILTER (isfinite(score) AND score > 3) AS likes
FROM windowed
GROUP BY window_start, product_id
QUALIFY pos <= 20
