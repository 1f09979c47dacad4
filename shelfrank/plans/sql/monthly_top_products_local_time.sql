WITH counts AS (
    SELECT strftime(timezone('Asia/Shanghai', to_timestamp(ts)), '%Y%m')::INT AS year_month,
        product_id, count(*) AS rating_count
    FROM ratings
    WHERE ts BETWEEN 0 AND 4102444799
    GROUP BY ALL
)
SELECT year_month,
    row_number() OVER (PARTITION BY year_month ORDER BY rating_count DESC, product_id)::INT AS pos,
    product_id,
    (SELECT min(name) FROM products p WHERE p.product_id = counts.product_id) AS name,
    rating_count,
    rating_count / sum(rating_count) OVER (PARTITION BY year_month) AS month_share
FROM counts
QUALIFY pos <= 20
