-- uses: rating_weights
SELECT a.product_id, b.product_id AS other_id, count(*) AS n_shared,
    coalesce(sum(a.weight * b.weight) / nullif(max(a.length * b.length), 0), 0) AS sim
FROM rating_weights a JOIN rating_weights b USING (user_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
