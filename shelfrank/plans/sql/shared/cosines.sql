-- uses: product_vectors
WITH cut AS (
    SELECT a.product_id, b.product_id AS other_id,
        a.features[:len(b.features)] AS x, b.features[:len(a.features)] AS y
    FROM product_vectors a, product_vectors b
)
SELECT product_id, other_id,
    list_dot_product(x, y) / nullif(sqrt(list_dot_product(x, x) * list_dot_product(y, y)), 0) AS sim
FROM cut
