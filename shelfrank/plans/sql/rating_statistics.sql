-- uses: dated_ratings
SELECT 'monthly' AS target, product_id, year_month, count(*) AS rating_count,
    NULL::DOUBLE AS avg_score
FROM dated_ratings GROUP BY product_id, year_month
UNION ALL
SELECT 'popular', product_id, NULL, count(*), NULL FROM dated_ratings GROUP BY product_id
UNION ALL
SELECT 'average', product_id, NULL, NULL, avg(finite_score) FROM dated_ratings GROUP BY product_id
