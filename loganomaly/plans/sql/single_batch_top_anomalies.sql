WITH {prelude},
c1 AS (SELECT coalesce(avg(response_time), 0.0) AS m1, coalesce(avg(hour), 0.0) AS m2,
              coalesce(avg(is_error), 0.0) AS m3, coalesce(avg(method_idx), 0.0) AS m4 FROM features),
s AS (
    SELECT f.*, sqrt(pow((f.response_time - c1.m1) / 5000.0, 2) + pow((f.hour - c1.m2) / 24.0, 2)
                   + pow((f.is_error - c1.m3) * 5.0, 2) + pow((f.method_idx - c1.m4) / 2.0, 2)) AS anomaly_score
    FROM features f CROSS JOIN c1
),
flagged AS (SELECT * FROM s WHERE anomaly_score > 2.0)
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, event_time ASC NULLS LAST, ip ASC NULLS LAST,
                                        response_time ASC NULLS LAST, status ASC NULLS LAST) AS INTEGER) AS rank,
       ip, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time, anomaly_score AS score, response_time AS resp_time,
       CAST(status AS BIGINT) AS status, (SELECT count(*) FROM flagged) AS total_anomalies
FROM flagged
ORDER BY anomaly_score DESC, event_time ASC NULLS LAST, ip ASC NULLS LAST, response_time ASC NULLS LAST, status ASC NULLS LAST
LIMIT 10
