WITH {prelude}
SELECT batch_date, count(*) AS valid_rows, count(*) FILTER (WHERE is_error = 1.0) AS error_rows,
       (count(*) FILTER (WHERE is_error = 1.0)) / count(*) AS error_rate
FROM features GROUP BY batch_date
