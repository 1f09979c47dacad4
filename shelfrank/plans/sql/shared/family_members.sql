-- uses: neighbours
WITH RECURSIVE links AS (
    SELECT a.product_id, a.other_id
    FROM neighbours a JOIN neighbours b ON a.product_id = b.other_id AND a.other_id = b.product_id
    WHERE a.sim > 0.6 AND b.sim > 0.6
), reached AS (
    SELECT product_id, product_id AS member FROM similarity_lists
    UNION
    SELECT r.product_id, l.other_id FROM reached r JOIN links l ON l.product_id = r.member
)
SELECT * FROM reached
