SELECT user_id, product_id, score, ts, event_id
FROM (FROM ratings UNION ALL BY NAME FROM rating_events)
WHERE isfinite(score)
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, score DESC
) = 1
