-- uses: served_entries
WITH kept AS (
    SELECT * FROM served_entries
    SEMI JOIN products USING (product_id)
    ANTI JOIN ratings USING (user_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY pos) = 1
)
SELECT user_id, count(kept.pos) OVER (PARTITION BY user_id ORDER BY kept.pos)::INT AS pos,
    product_id, score
FROM current_lists LEFT JOIN kept USING (user_id)
