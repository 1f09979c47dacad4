-- uses: neighbours, cosines
SELECT product_id,
    count(n.sim) AS n_neighbours,
    count(c.sim) AS n_compared,
    avg(abs(n.sim - c.sim)) AS mean_gap,
    max(abs(n.sim - c.sim)) AS max_gap,
    count(*) FILTER ((round(n.sim, 9) > 0.4) <> (round(c.sim, 9) > 0.4)) AS n_crossed
FROM similarity_lists
LEFT JOIN neighbours n USING (product_id)
LEFT JOIN cosines c USING (product_id, other_id)
GROUP BY ALL
