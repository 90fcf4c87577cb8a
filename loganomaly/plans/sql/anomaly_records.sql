WITH {prelude}
SELECT batch_date, ip, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time, anomaly_score AS score,
       response_time AS resp_time, CAST(status AS BIGINT) AS status, label
FROM scored WHERE prediction = 1
