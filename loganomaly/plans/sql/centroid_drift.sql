WITH {prelude},
d AS (
    SELECT batch_date, m1, m2, m3, m4,
        m1 - lag(m1) OVER (ORDER BY batch_date) AS d1, m2 - lag(m2) OVER (ORDER BY batch_date) AS d2,
        m3 - lag(m3) OVER (ORDER BY batch_date) AS d3, m4 - lag(m4) OVER (ORDER BY batch_date) AS d4
    FROM centroids
)
SELECT batch_date, m1 AS mean_response_time, m2 AS mean_hour, m3 AS mean_is_error, m4 AS mean_method_idx,
       d1 AS d_response_time, d2 AS d_hour, d3 AS d_is_error, d4 AS d_method_idx,
       sqrt(pow(d1 / 5000.0, 2) + pow(d2 / 24.0, 2) + pow(d3 * 5.0, 2) + pow(d4 / 2.0, 2)) AS distance
FROM d
