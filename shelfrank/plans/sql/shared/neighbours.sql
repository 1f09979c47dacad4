SELECT product_id, entry.product_id AS other_id, arg_max(entry.score, place) AS sim
FROM (
    SELECT product_id, unnest(recs) AS entry, generate_subscripts(recs, 1) AS place
    FROM similarity_lists
)
WHERE entry.product_id IS NOT NULL AND isfinite(entry.score)
GROUP BY ALL
