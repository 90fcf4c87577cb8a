WITH {prelude}
SELECT batch_date, ip, count(*) AS requests, count(*) FILTER (WHERE is_error = 1.0) AS errors,
       avg(response_time) AS mean_latency, count(*) FILTER (WHERE prediction = 1) AS flagged,
       max(anomaly_score) AS max_score
FROM scored GROUP BY batch_date, ip
