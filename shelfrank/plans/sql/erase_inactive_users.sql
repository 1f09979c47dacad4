-- uses: recorded_ratings
SELECT user_id, last_ts,
    (SELECT count(*) FROM ratings WHERE user_id = users.user_id) AS n_ratings,
    (SELECT count(*) FROM history_lists WHERE list_key = 'userId:' || users.user_id) AS n_history_lists,
    (SELECT count(*) FROM served_lists WHERE user_id = users.user_id) AS n_served_lists,
    (SELECT count(*) FROM user_factors WHERE user_id = users.user_id) AS n_vectors
FROM (SELECT user_id, max(ts) AS last_ts FROM recorded_ratings GROUP BY ALL) AS users
WHERE last_ts < 1690070400
