WITH {prelude},
fixed AS (SELECT * FROM centroids WHERE batch_date = (SELECT min(batch_date) FROM access_logs)),
s AS (
    SELECT f.*, sqrt(pow((f.response_time - c.m1) / 5000.0, 2) + pow((f.hour - c.m2) / 24.0, 2)
                   + pow((f.is_error - c.m3) * 5.0, 2) + pow((f.method_idx - c.m4) / 2.0, 2)) AS anomaly_score
    FROM features f CROSS JOIN fixed c
)
SELECT batch_date, ip, event_time, CAST(status AS BIGINT) AS status, response_time, label, anomaly_score,
       CASE WHEN anomaly_score > 2.0 THEN 1 ELSE 0 END AS prediction, 0 AS cluster
FROM s
