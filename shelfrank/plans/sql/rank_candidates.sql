-- uses: event_evidence
WITH scores AS (
    SELECT user_id, candidate_id AS product_id,
        avg(sim * score) + log10(
            greatest(count(*) FILTER (score > 3), 1) / greatest(count(*) FILTER (score <= 3), 1)
        ) AS score
    FROM event_evidence
    WHERE age = 1 AND sim > 0.4
    GROUP BY user_id, candidate_id
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS pos,
    product_id, score
FROM scores
