WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM rating_events
), visits AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM gaps
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS n_events, count(DISTINCT product_id) AS n_products
FROM visits
GROUP BY user_id, visit
HAVING n_events > 21
