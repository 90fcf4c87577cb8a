WITH {prelude}
SELECT batch_date, ip, event_time, CAST(status AS BIGINT) AS status, response_time, label, anomaly_score,
       prediction, cluster
FROM scored WHERE label = 1 AND prediction = 0
