-- uses: neighbours
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sim DESC, other_id)::INT AS pos
FROM neighbours
