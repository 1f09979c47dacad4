WITH scores AS (SELECT * FROM ratings WHERE isfinite(score)),
damped AS (
    SELECT product_id, count(*) AS n_scores, avg(score) AS avg_score,
        (sum(score) + 20 * (SELECT avg(score) FROM scores)) / (count(*) + 20) AS damped_score
    FROM scores
    GROUP BY product_id
)
SELECT *, row_number() OVER (ORDER BY round(damped_score, 9) DESC, product_id) AS pos FROM damped
