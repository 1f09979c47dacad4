-- uses: delivered_ratings
SELECT message_id, user_id, product_id, score, ts, arrived_at
FROM delivered_ratings JOIN rating_messages ON message_id = record_id
WHERE source = 'rating_messages'
