-- uses: served_entries
WITH firsts AS (
    SELECT user_id, product_id, min(pos) AS place
    FROM served_entries WHERE product_id IS NOT NULL GROUP BY ALL
), ids AS (SELECT product_id FROM products UNION SELECT product_id FROM firsts)
SELECT product_id,
    product_id IN (SELECT product_id FROM products) AS in_catalog,
    count(place) AS n_lists,
    avg(place) AS avg_pos,
    count(place) / nullif((SELECT count(*) FROM firsts), 0) AS list_share,
    (SELECT count(*) FROM ratings r WHERE r.product_id = ids.product_id)
        / nullif((SELECT count(*) FROM ratings), 0) AS rating_share
FROM ids LEFT JOIN firsts USING (product_id)
GROUP BY product_id
