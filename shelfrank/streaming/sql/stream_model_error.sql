-- uses: delivered_ratings, predictions
SELECT ts - (ts % 3600 + 3600) % 3600 AS hour_start,
    count(*) AS n_messages,
    count(prediction) AS n_scored,
    sqrt(avg(pow(score - prediction, 2))) AS rmse,
    avg(abs(score - prediction)) AS mae
FROM delivered_ratings LEFT JOIN predictions USING (user_id, product_id)
WHERE source = 'rating_messages'
GROUP BY ALL
