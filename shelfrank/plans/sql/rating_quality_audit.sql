-- uses: dated_ratings
SELECT year_month,
    count(*) AS n_rows,
    count(*) FILTER (finite_score IS NULL) AS no_score,
    count(*) FILTER (finite_score < 0.5 OR finite_score > 5) AS off_scale,
    count(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS uncatalogued,
    count(*) - count(DISTINCT (user_id, product_id, score, ts)) AS repeated_rows,
    count(*) - count(DISTINCT (user_id, product_id)) AS repeated_pairs
FROM dated_ratings
GROUP BY year_month
