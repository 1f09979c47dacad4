-- Every listed similarity from an event's candidates to the 21 events that end with it.
-- uses: ordered_events, event_candidates
SELECT e.event_id, e.user_id, e.age, c.candidate_id, h.product_id AS history_id, n.sim, h.score
FROM ordered_events e
JOIN event_candidates c USING (event_id)
JOIN ordered_events h ON h.user_id = e.user_id AND h.age BETWEEN e.age AND e.age + 20
JOIN neighbours n ON n.product_id = c.candidate_id AND n.other_id = h.product_id
