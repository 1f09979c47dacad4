SELECT product_id,
    count(*) AS rating_count,
    count(event_id) AS live_count,
    avg(score) FILTER (isfinite(score)) AS avg_score,
    max(ts) AS last_ts
FROM (FROM ratings UNION ALL BY NAME FROM rating_events)
GROUP BY ALL
