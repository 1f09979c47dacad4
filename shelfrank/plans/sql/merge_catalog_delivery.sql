-- uses: delivered_products
WITH winners AS (
    SELECT * EXCLUDE (line_no) FROM delivered_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1
)
SELECT *, 'kept' AS outcome FROM products ANTI JOIN winners USING (product_id)
UNION ALL
SELECT *,
    CASE
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'inserted'
        WHEN product_id IN (SELECT product_id FROM (FROM products EXCEPT FROM winners))
            THEN 'updated'
        ELSE 'unchanged'
    END
FROM winners
