-- uses: event_evidence
WITH cuts AS (SELECT unnest([0.2, 0.4, 0.6])::DOUBLE AS min_sim),
trials AS (
    SELECT e.event_id, successor.product_id AS wanted
    FROM ordered_events e
    JOIN ordered_events successor ON successor.user_id = e.user_id AND successor.age = e.age - 1
    WHERE successor.product_id <> e.product_id
), lists AS (
    SELECT min_sim, event_id, candidate_id = wanted AS is_hit,
        row_number() OVER (
            PARTITION BY min_sim, event_id ORDER BY avg(sim * score) DESC, candidate_id
        ) AS place
    FROM trials JOIN event_evidence USING (event_id) JOIN cuts ON sim > min_sim
    GROUP BY min_sim, event_id, wanted, candidate_id
)
SELECT min_sim,
    (SELECT count(*) FROM trials) AS n_trials,
    count(DISTINCT event_id) AS n_lists,
    count(*) FILTER (is_hit) AS n_hits,
    coalesce(sum(1 / place) FILTER (is_hit), 0) / nullif((SELECT count(*) FROM trials), 0) AS mrr
FROM cuts LEFT JOIN lists USING (min_sim)
GROUP BY min_sim
