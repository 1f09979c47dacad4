-- uses: current_lists
WITH lists AS (
    SELECT 'ProductRecs' AS collection, product_id AS owner_id, recs FROM similarity_lists
    UNION ALL SELECT 'StreamRecs', user_id, recs FROM current_lists
), entries AS (
    SELECT collection, owner_id, generate_subscripts(recs, 1) AS pos, unnest(recs) AS entry
    FROM lists
)
SELECT collection, owner_id, pos, entry.product_id, entry.score, NULL::BIGINT AS ts FROM entries
UNION ALL SELECT collection, owner_id, 0, NULL, NULL, NULL FROM lists WHERE coalesce(len(recs), 0) = 0
UNION ALL SELECT 'Rating', user_id, NULL, product_id, score, ts FROM ratings
