WITH {prelude}
SELECT batch_date, floor(anomaly_score / 0.25) * 0.25 AS bin_start, count(*) AS n_rows
FROM scored GROUP BY batch_date, floor(anomaly_score / 0.25) * 0.25
