WITH {prelude}
SELECT batch_date, hour, count(*) AS requests, count(*) FILTER (WHERE is_error = 1.0) AS errors,
       avg(response_time) AS mean_latency, count(*) FILTER (WHERE prediction = 1) AS flagged
FROM scored GROUP BY batch_date, hour
