WITH counts AS (
    SELECT product_id,
        count(*) FILTER (ts >= 1719792000 - 2592000) AS recent_count,
        count(*) FILTER (ts < 1719792000 - 2592000) AS previous_count
    FROM ratings
    WHERE ts >= 1719792000 - 2 * 2592000 AND ts < 1719792000
    GROUP BY ALL
)
SELECT *,
    recent_count / nullif(previous_count, 0) AS growth,
    rank() OVER (ORDER BY recent_count DESC) AS recent_rank,
    rank() OVER (ORDER BY previous_count DESC) AS previous_rank
FROM counts
