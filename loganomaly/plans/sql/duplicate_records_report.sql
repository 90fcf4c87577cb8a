WITH rows_ AS (
    SELECT batch_date, count(*) AS n_rows FROM access_logs GROUP BY batch_date
),
dist AS (
    SELECT batch_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM access_logs) GROUP BY batch_date
),
keys AS (
    SELECT batch_date, count(*) AS repeated_keys
    FROM (SELECT batch_date, file_id, line_no FROM access_logs GROUP BY ALL HAVING count(*) > 1) GROUP BY batch_date
)
SELECT r.batch_date, n_rows, distinct_rows, n_rows - distinct_rows AS extra_copies,
       coalesce(repeated_keys, 0) AS repeated_keys
FROM rows_ r JOIN dist USING (batch_date) LEFT JOIN keys USING (batch_date)
