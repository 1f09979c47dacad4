-- uses: current_lists
SELECT user_id, pos::INT AS pos, entry.product_id AS product_id, entry.score AS score
FROM (
    SELECT user_id, unnest(recs) AS entry, generate_subscripts(recs, 1) AS pos FROM current_lists
)
