SELECT 'user' AS kind, user_id AS id, count(*) AS rating_count FROM ratings GROUP BY ALL
UNION ALL
SELECT 'product', product_id, count(*) FROM ratings GROUP BY ALL
