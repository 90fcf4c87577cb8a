WITH {prelude},
raw AS (SELECT batch_date, count(*) AS raw_rows FROM access_logs GROUP BY batch_date),
sc AS (SELECT batch_date, count(*) AS valid_rows, count(*) FILTER (WHERE prediction = 1) AS flagged,
              count(*) FILTER (WHERE anomaly_score IS NULL) AS null_scores FROM scored GROUP BY batch_date)
SELECT raw.batch_date, raw_rows, coalesce(valid_rows, 0) AS valid_rows, coalesce(flagged, 0) AS flagged,
       coalesce(null_scores, 0) AS null_scores
FROM raw LEFT JOIN sc USING (batch_date)
