-- uses: product_labels, dated_ratings
SELECT label AS tag,
    count(DISTINCT product_id) AS n_products,
    count(user_id) AS rating_count,
    count(DISTINCT user_id) AS n_raters,
    count(*) FILTER (finite_score > 3) AS likes,
    avg(finite_score) AS avg_score
FROM product_labels LEFT JOIN dated_ratings USING (product_id)
WHERE kind = 'tag'
GROUP BY ALL
