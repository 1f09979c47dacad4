-- uses: event_evidence
SELECT user_id, candidate_id, history_id, sim, score AS rating
FROM event_evidence
WHERE age = 1 AND sim > 0.4
