-- uses: event_evidence
WITH moods AS (
    SELECT user_id,
        count(*) FILTER (score > 3)::INT AS likes, count(*) FILTER (score <= 3)::INT AS dislikes
    FROM ordered_events WHERE age <= 21 GROUP BY ALL
)
SELECT user_id, candidate_id AS product_id, avg(sim * score) AS base_score, likes, dislikes,
    base_score + log10(greatest(likes, 1) / greatest(dislikes, 1)) AS global_score,
    base_score + log10(
        greatest(count(*) FILTER (score > 3), 1) / greatest(count(*) FILTER (score <= 3), 1)
    ) AS gated_score
FROM event_evidence JOIN moods USING (user_id)
WHERE age = 1 AND sim > 0.4
GROUP BY user_id, candidate_id, likes, dislikes
