-- uses: delivered_ratings
WITH judged AS (
    SELECT record_id AS message_id, ts,
        row_number() OVER (PARTITION BY user_id, product_id, score, ts ORDER BY record_id) > 1 AS is_resent,
        ts < max(ts) OVER (PARTITION BY user_id ORDER BY record_id) AS is_out_of_order
    FROM delivered_ratings WHERE source = 'rating_messages'
), arrivals AS (
    SELECT message_id, floor(epoch(arrived_at))::BIGINT AS arrival FROM rating_messages
)
SELECT arrival - (arrival % 3600 + 3600) % 3600 AS hour_start,
    count(*) AS n_messages,
    count(*) - count(ts) AS n_malformed,
    count(*) FILTER (is_resent) AS n_resent,
    count(*) FILTER (is_out_of_order) AS n_out_of_order,
    quantile_disc(arrival::HUGEINT - ts, 0.5)::DOUBLE AS median_delay,
    quantile_disc(arrival::HUGEINT - ts, 0.99)::DOUBLE AS p99_delay
FROM arrivals LEFT JOIN judged USING (message_id)
GROUP BY ALL
