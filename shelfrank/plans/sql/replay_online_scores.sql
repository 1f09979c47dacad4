-- uses: event_evidence
SELECT event_id, user_id,
    row_number() OVER (PARTITION BY event_id ORDER BY avg(sim * score) DESC, candidate_id)::INT
        AS pos,
    candidate_id AS product_id, avg(sim * score) AS score, count(*)::INT AS n_terms
FROM event_evidence
WHERE sim > 0.4
GROUP BY event_id, user_id, candidate_id
