-- uses: user_vectors, product_vectors, current_lists
WITH rated AS (
    SELECT 'user' AS kind, user_id AS id FROM ratings
    UNION ALL SELECT 'product', product_id FROM ratings
), vectors AS (
    SELECT 'user' AS kind, user_id AS id FROM user_vectors
    UNION ALL SELECT 'product', product_id FROM product_vectors
), lists AS (
    SELECT 'user' AS kind, user_id AS id FROM current_lists WHERE len(recs) > 0
    UNION ALL SELECT 'product', product_id FROM similarity_lists WHERE len(recs) > 0
)
SELECT k AS kind,
    (SELECT count(DISTINCT id) FROM rated WHERE kind = k) AS n_ids,
    (SELECT count(DISTINCT id) FROM rated NATURAL JOIN vectors WHERE kind = k) AS n_with_vector,
    (SELECT count(DISTINCT id) FROM rated NATURAL JOIN lists WHERE kind = k) AS n_with_list,
    (SELECT count(*) FROM rated NATURAL JOIN vectors WHERE kind = k) AS n_rows_covered,
    (SELECT count(*) FROM (FROM vectors EXCEPT FROM rated) WHERE kind = k) AS n_stale_vectors
FROM (VALUES ('user'), ('product')) kinds(k)
