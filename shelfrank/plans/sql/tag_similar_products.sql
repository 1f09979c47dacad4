-- uses: product_labels
WITH tags AS (SELECT product_id, label FROM product_labels WHERE kind = 'tag'),
weights AS (
    SELECT *,
        ln((SELECT count(DISTINCT product_id) FROM tags) / count(*) OVER (PARTITION BY label))
            AS weight
    FROM tags
), vectors AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY product_id)) AS length FROM weights
), pairs AS (
    SELECT a.product_id, b.product_id AS other_id,
        sum(a.weight * b.weight) / nullif(max(a.length * b.length), 0) AS sim
    FROM vectors a JOIN vectors b USING (label)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY round(sim, 9) DESC, other_id)::INT AS pos,
    other_id, sim
FROM pairs
WHERE sim > 0
QUALIFY pos <= 20
