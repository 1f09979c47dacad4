-- uses: predictions
WITH errors AS (
    SELECT pow(score - prediction, 2) AS error,
        count(*) OVER (PARTITION BY user_id, product_id) AS d
    FROM ratings JOIN predictions USING (user_id, product_id)
    WHERE isfinite(score)
)
SELECT 'per_row' AS weighting, count(*) AS n, sqrt(avg(error)) AS rmse FROM errors
UNION ALL
SELECT 'pair_join', coalesce(sum(d), 0)::BIGINT, sqrt(sum(d * error) / sum(d)) FROM errors
