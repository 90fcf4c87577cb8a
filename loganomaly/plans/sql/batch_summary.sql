WITH {prelude},
raw AS (SELECT batch_date, count(*) AS raw_rows FROM access_logs GROUP BY batch_date),
sc AS (SELECT batch_date, count(*) FILTER (WHERE prediction = 1) AS flagged, max(anomaly_score) AS max_score
       FROM scored GROUP BY batch_date)
SELECT raw.batch_date, raw_rows, coalesce(c.n_rows, 0) AS valid_rows,
       coalesce(c.m1, 0.0) AS mean_response_time, coalesce(c.m2, 0.0) AS mean_hour,
       coalesce(c.m3, 0.0) AS mean_is_error, coalesce(c.m4, 0.0) AS mean_method_idx,
       coalesce(flagged, 0) AS flagged, max_score
FROM raw LEFT JOIN centroids c USING (batch_date) LEFT JOIN sc USING (batch_date)
