-- uses: delivered_ratings
SELECT user_id, product_id, score, ts FROM ratings
UNION ALL SELECT user_id, product_id, score, ts FROM rating_events
UNION ALL SELECT user_id, product_id, score, ts FROM delivered_ratings WHERE source = 'rating_messages'
