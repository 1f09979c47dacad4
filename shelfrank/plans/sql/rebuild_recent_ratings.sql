SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, product_id, score DESC)::INT AS pos,
    product_id, score
FROM ratings
WHERE isfinite(score) AND ts IS NOT NULL
QUALIFY pos <= 21
