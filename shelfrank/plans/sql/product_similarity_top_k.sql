-- uses: cosines
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY round(sim, 9) DESC, other_id)::INT AS pos,
    other_id, sim
FROM cosines
WHERE product_id <> other_id AND sim IS NOT NULL
QUALIFY pos <= 20
