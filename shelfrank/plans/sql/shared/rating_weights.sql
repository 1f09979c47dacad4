SELECT user_id, product_id, avg(score) AS weight,
    sqrt(sum(avg(score) * avg(score)) OVER (PARTITION BY product_id)) AS length
FROM ratings
WHERE isfinite(score)
GROUP BY user_id, product_id
