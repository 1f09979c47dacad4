-- uses: delivered_ratings, neighbours, cached_history, served_entries
WITH newest AS (
    SELECT * FROM delivered_ratings SEMI JOIN similarity_lists USING (product_id)
    WHERE source = 'rating_messages'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, record_id DESC) = 1
), candidates AS (
    SELECT m.user_id, other_id AS candidate_id
    FROM newest m
    JOIN neighbours n USING (product_id)
    ANTI JOIN ratings r ON r.user_id = m.user_id AND r.product_id = n.other_id
    QUALIFY row_number() OVER (PARTITION BY m.user_id ORDER BY sim DESC, other_id) <= 20
), entries AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY avg(sim * score) DESC, candidate_id) AS pos,
        candidate_id AS product_id, avg(sim * score) AS score
    FROM candidates
    JOIN cached_history h USING (user_id)
    JOIN neighbours n ON n.product_id = candidate_id AND n.other_id = h.product_id AND sim > 0.4
    GROUP BY user_id, candidate_id
    UNION ALL
    SELECT * FROM served_entries ANTI JOIN newest USING (user_id)
)
SELECT user_id, coalesce(pos, 0)::INT AS pos, product_id, score
FROM (SELECT user_id FROM newest UNION SELECT user_id FROM served_lists)
LEFT JOIN entries USING (user_id)
