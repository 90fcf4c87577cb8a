WITH {prelude}
SELECT s.batch_date, l.folder, count(*) AS n_rows, count(*) FILTER (WHERE s.prediction = 1) AS flagged,
       count(*) FILTER (WHERE s.label = 1) AS labelled_anomalies
FROM scored s LEFT JOIN landed_files l ON s.file_id = l.file_id
GROUP BY s.batch_date, l.folder
