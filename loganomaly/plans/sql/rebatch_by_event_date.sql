WITH {prelude},
f AS (SELECT *, CAST(event_time AS DATE) AS date FROM features),
c AS (SELECT date, coalesce(avg(response_time), 0.0) AS m1, avg(hour) AS m2, avg(is_error) AS m3,
             avg(method_idx) AS m4 FROM f GROUP BY date),
s AS (
    SELECT f.*, sqrt(pow((f.response_time - c.m1) / 5000.0, 2) + pow((f.hour - c.m2) / 24.0, 2)
                   + pow((f.is_error - c.m3) * 5.0, 2) + pow((f.method_idx - c.m4) / 2.0, 2)) AS anomaly_score
    FROM f JOIN c USING (date)
)
SELECT date, ip, event_time, CAST(status AS BIGINT) AS status, response_time, label, anomaly_score,
       CASE WHEN anomaly_score > 2.0 THEN 1 ELSE 0 END AS prediction, 0 AS cluster
FROM s
