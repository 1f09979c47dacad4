-- uses: delivered_ratings
SELECT min(record_id) AS line_no, user_id, product_id, score, ts
FROM delivered_ratings ANTI JOIN ratings USING (user_id, product_id, score, ts)
WHERE source = 'rating_lines'
GROUP BY ALL
