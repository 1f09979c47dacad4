-- uses: served_entries, predictions
WITH seen AS (
    SELECT user_id, product_id FROM ratings UNION SELECT user_id, product_id FROM rating_events
), offers AS (
    SELECT user_id, product_id, 'live' AS origin, 1 AS turn, pos::DOUBLE AS place
    FROM served_entries
    UNION ALL
    SELECT user_id, product_id, 'model', 2, -round(prediction, 9)
    FROM predictions WHERE prediction > 0
    UNION ALL
    SELECT user_id, product_id, 'popular', 3, -n
    FROM (SELECT DISTINCT user_id FROM seen), (SELECT product_id, count(*) n FROM ratings GROUP BY 1)
), firsts AS (
    SELECT * FROM offers
    SEMI JOIN seen known USING (user_id)
    SEMI JOIN products USING (product_id)
    ANTI JOIN seen USING (user_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY turn, place) = 1
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY turn, place, product_id)::INT AS pos,
    product_id, origin
FROM firsts
QUALIFY pos <= 20
