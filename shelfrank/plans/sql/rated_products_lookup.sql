SELECT user_id, product_id, count(*) AS n_ratings, max(ts) AS last_ts
FROM ratings
WHERE user_id IN (SELECT user_id FROM rating_events)
GROUP BY ALL
