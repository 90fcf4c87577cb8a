SELECT batch_date AS date,
       CASE WHEN label = 0 THEN 'normal' WHEN label = 1 THEN 'anomaly' ELSE 'unknown' END AS kind,
       "timestamp", ip, method, url, status, response_time, label
FROM access_logs
