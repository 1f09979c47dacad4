-- uses: predictions
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY round(prediction, 9) DESC, user_id)::INT
        AS pos,
    user_id, prediction AS score
FROM predictions
SEMI JOIN rating_events active USING (user_id)
ANTI JOIN ratings USING (user_id, product_id)
ANTI JOIN rating_events USING (user_id, product_id)
WHERE prediction > 3
QUALIFY pos <= 100
