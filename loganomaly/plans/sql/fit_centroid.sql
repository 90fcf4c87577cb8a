WITH {prelude},
raw AS (SELECT DISTINCT batch_date FROM access_logs)
SELECT raw.batch_date, coalesce(c.n_rows, 0) AS n_rows,
       coalesce(c.m1, 0.0) AS mean_response_time, coalesce(c.m2, 0.0) AS mean_hour,
       coalesce(c.m3, 0.0) AS mean_is_error, coalesce(c.m4, 0.0) AS mean_method_idx
FROM raw LEFT JOIN centroids c USING (batch_date)
