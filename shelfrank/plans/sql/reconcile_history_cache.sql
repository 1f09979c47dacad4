-- uses: recorded_ratings, cache_entries
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC NULLS LAST, product_id, score DESC) AS place
    FROM recorded_ratings WHERE isfinite(score)
), recorded AS (
    SELECT user_id, product_id, score, min(place) AS place, max(ts) AS last_ts FROM placed GROUP BY ALL
), cached AS (
    SELECT user_id, product_id, score, min(pos) AS cache_pos FROM cache_entries GROUP BY ALL
)
SELECT user_id, product_id, score,
    CASE WHEN place IS NULL THEN 'cache_only'
        WHEN place <= 21 AND cache_pos IS NULL THEN 'not_cached'
        WHEN place <= 21 AND cache_pos > 21 THEN 'buried' END AS fault,
    cache_pos, last_ts
FROM recorded FULL JOIN cached USING (user_id, product_id, score)
WHERE fault IS NOT NULL
