WITH {prelude}
SELECT ip, event_time, CAST(status AS BIGINT) AS status, response_time, label, anomaly_score,
       prediction, cluster, batch_date AS date
FROM scored
