WITH {prelude},
lab AS (SELECT batch_date, anomaly_score, label FROM scored WHERE label IS NOT NULL),
pos AS (SELECT batch_date, count(*) FILTER (WHERE label = 1) AS p FROM lab GROUP BY batch_date),
cand AS (SELECT DISTINCT batch_date, anomaly_score AS t FROM lab WHERE anomaly_score IS NOT NULL),
counts AS (
    SELECT c.batch_date, c.t,
           count(*) FILTER (WHERE l.anomaly_score > c.t AND l.label = 1) AS tp,
           count(*) FILTER (WHERE l.anomaly_score > c.t AND l.label <> 1) AS fp
    FROM cand c JOIN lab l USING (batch_date) GROUP BY c.batch_date, c.t
),
f AS (
    SELECT k.batch_date, k.t, k.tp, k.fp, p.p - k.tp AS fn,
           CASE WHEN k.tp = 0 THEN 0.0 ELSE 2.0 * k.tp / (2.0 * k.tp + k.fp + (p.p - k.tp)) END AS f1
    FROM counts k JOIN pos p USING (batch_date)
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY f1 DESC, t ASC) AS rk FROM f
)
SELECT batch_date, t AS threshold, f1,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       tp + fp AS flagged
FROM best WHERE rk = 1
