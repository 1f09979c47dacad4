-- uses: predictions
WITH scores AS (SELECT * FROM ratings WHERE isfinite(score)),
users AS (SELECT user_id, avg(score) AS user_mean, count(*) AS n FROM scores GROUP BY ALL),
rated AS (SELECT product_id, avg(score) AS product_mean FROM scores GROUP BY ALL),
guesses AS (
    SELECT score, overall,
        CASE WHEN n >= 20 THEN '20+' WHEN n >= 5 THEN '5-19' WHEN n >= 1 THEN '1-4' ELSE '0' END
            AS user_band,
        unnest(['global_mean', 'product_mean', 'user_mean', 'saved_model']) AS predictor,
        unnest([overall, product_mean, user_mean, prediction]) AS guess
    FROM (SELECT *, (SELECT avg(score) FROM scores) AS overall FROM rating_events)
    LEFT JOIN users USING (user_id)
    LEFT JOIN rated USING (product_id)
    LEFT JOIN predictions USING (user_id, product_id)
    WHERE isfinite(score)
)
SELECT predictor, user_band,
    count(*) AS n_events,
    count(*) FILTER (guess IS NULL) AS n_fallback,
    sqrt(avg(pow(score - coalesce(guess, overall), 2))) AS rmse
FROM guesses
GROUP BY ALL
