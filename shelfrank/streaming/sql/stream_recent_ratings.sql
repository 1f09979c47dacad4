-- uses: ordered_events
SELECT user_id, age::INT AS pos, event_id, product_id, score, ts FROM ordered_events WHERE age <= 21
