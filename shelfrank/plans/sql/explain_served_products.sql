-- uses: served_entries, neighbours
WITH reasons AS (
    SELECT e.user_id, e.pos, n.other_id AS reason_id, n.sim
    FROM served_entries e
    JOIN neighbours n USING (product_id)
    JOIN ratings r ON r.user_id = e.user_id AND r.product_id = n.other_id
    WHERE n.sim > 0.4 AND n.other_id <> e.product_id AND isfinite(r.score) AND r.score > 3
    QUALIFY row_number() OVER (PARTITION BY e.user_id, e.pos ORDER BY n.sim DESC, n.other_id) = 1
)
SELECT user_id, pos, product_id, reason_id,
    (SELECT min(name) FROM products p WHERE p.product_id = reason_id) AS reason_name, sim
FROM served_entries LEFT JOIN reasons USING (user_id, pos)
WHERE product_id IS NOT NULL
