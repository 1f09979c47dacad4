SELECT *,
    if(isfinite(score), score, NULL) AS finite_score,
    CASE WHEN ts BETWEEN -62135596800 AND 253402300799
        THEN strftime(make_timestamp(ts * 1000000), '%Y%m')::INT END AS year_month
FROM ratings
