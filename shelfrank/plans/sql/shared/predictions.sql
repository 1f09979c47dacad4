-- uses: user_vectors, product_vectors
SELECT user_id, product_id,
    list_dot_product(u.features[:len(p.features)], p.features[:len(u.features)]) AS prediction
FROM user_vectors u, product_vectors p
