-- uses: product_labels, dated_ratings
SELECT label AS category,
    row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, product_id)::INT AS pos,
    product_id, count(*) AS rating_count, avg(finite_score) AS avg_score
FROM product_labels JOIN dated_ratings USING (product_id)
WHERE kind = 'category'
GROUP BY label, product_id
QUALIFY pos <= 20
