-- uses: product_labels, dated_ratings
WITH favourites AS (
    SELECT user_id, label AS top_category
    FROM dated_ratings JOIN product_labels USING (product_id)
    WHERE kind = 'category' AND finite_score > 3
    GROUP BY user_id, label
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, label) = 1
)
SELECT user_id,
    count(*) AS rating_count,
    count(DISTINCT product_id) AS n_products,
    avg(finite_score) AS avg_score,
    count(*) FILTER (finite_score > 3) AS likes,
    count(*) FILTER (finite_score <= 3) AS dislikes,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    top_category
FROM dated_ratings LEFT JOIN favourites USING (user_id)
GROUP BY ALL
