WITH {prelude}
SELECT batch_date, method_idx, count(*) AS requests FROM features GROUP BY batch_date, method_idx
