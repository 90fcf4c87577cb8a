WITH {prelude}
SELECT ip, event_time, CAST(status AS BIGINT) AS status, response_time, label, anomaly_score, prediction, cluster
FROM scored WHERE batch_date = (SELECT min(batch_date) FROM access_logs)
