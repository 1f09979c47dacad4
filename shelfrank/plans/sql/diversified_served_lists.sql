-- uses: served_entries, family_members
WITH entries AS (
    SELECT user_id, product_id, coalesce(min(member), product_id) AS family_id,
        min(pos) AS stored_pos
    FROM served_entries LEFT JOIN family_members USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY user_id, product_id
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, family_id ORDER BY stored_pos) AS turn
    FROM entries
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY turn, stored_pos)::INT AS pos,
    product_id, family_id, stored_pos
FROM turns
