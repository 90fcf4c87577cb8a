WITH {prelude}
SELECT batch_date, status, count(*) AS requests FROM features GROUP BY batch_date, status
