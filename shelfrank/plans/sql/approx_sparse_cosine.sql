-- uses: co_rated
SELECT product_id, other_id, sim AS sim_estimate
FROM co_rated
WHERE product_id < other_id AND sim >= 0.2
