WITH {prelude}
SELECT batch_date, count(response_time) AS n, avg(response_time) AS mean, min(response_time) AS min,
       max(response_time) AS max, stddev_samp(response_time) AS stddev
FROM features GROUP BY batch_date
