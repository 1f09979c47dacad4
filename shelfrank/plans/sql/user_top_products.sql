-- uses: predictions
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, product_id)::INT
        AS pos,
    product_id, prediction AS score
FROM predictions SEMI JOIN ratings USING (user_id) SEMI JOIN ratings rated USING (product_id)
WHERE prediction > 0
QUALIFY pos <= 20
