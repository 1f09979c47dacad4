-- uses: served_entries
WITH depths(k) AS (VALUES (5), (10), (20)),
liked AS (
    SELECT user_id, product_id, min(pos) AS place
    FROM rating_events e
    SEMI JOIN current_lists USING (user_id)
    LEFT JOIN served_entries USING (user_id, product_id)
    WHERE isfinite(e.score) AND e.score > 3
    GROUP BY ALL
), users AS (
    SELECT k, user_id, count(*) AS n_liked, count(*) FILTER (place <= k) AS hits,
        coalesce(sum(1 / log2(place + 1)) FILTER (place <= k), 0) AS gain
    FROM liked, depths
    GROUP BY ALL
)
SELECT k,
    count(user_id) AS n_users,
    avg(sign(hits)) AS hit_rate,
    avg(hits / k) AS precision_at_k,
    avg(hits / n_liked) AS recall_at_k,
    avg(gain / list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least(k, n_liked))]))
        AS ndcg_at_k
FROM depths LEFT JOIN users USING (k)
GROUP BY k
