-- uses: predictions
SELECT user_id, product_id, score, ts, prediction, pow(score - prediction, 2) AS sq_error
FROM ratings JOIN predictions USING (user_id, product_id)
WHERE isfinite(score)
