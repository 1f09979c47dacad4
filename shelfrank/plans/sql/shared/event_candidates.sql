-- uses: neighbours
SELECT e.event_id, e.user_id,
    row_number() OVER (PARTITION BY e.event_id ORDER BY sim DESC, other_id)::INT AS pos,
    other_id AS candidate_id, sim
FROM rating_events e
JOIN neighbours n USING (product_id)
ANTI JOIN ratings r ON r.user_id = e.user_id AND r.product_id = n.other_id
QUALIFY pos <= 20
