WITH {prelude},
c AS (
    SELECT batch_date,
        count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
        count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
        count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
        count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
    FROM scored WHERE label IS NOT NULL GROUP BY batch_date
)
SELECT batch_date, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
