WITH {prelude},
per_setting AS (
    SELECT s.setting_id, s.threshold, s.latency_scale, s.hour_scale, s.error_weight, s.method_scale,
           f.batch_date, f.label, f.response_time, f.hour, f.method_idx,
           CAST(CASE WHEN f.status >= s.error_floor THEN 1 ELSE 0 END AS DOUBLE) AS is_err
    FROM features f CROSS JOIN detector_settings s
),
cents AS (
    SELECT setting_id, batch_date, coalesce(avg(response_time), 0.0) AS m1, avg(hour) AS m2, avg(is_err) AS m3,
           avg(method_idx) AS m4
    FROM per_setting GROUP BY setting_id, batch_date
),
sc AS (
    SELECT p.setting_id, p.batch_date, p.label, p.threshold,
           sqrt(pow((p.response_time - c.m1) / p.latency_scale, 2) + pow((p.hour - c.m2) / p.hour_scale, 2)
                + pow((p.is_err - c.m3) * p.error_weight, 2) + pow((p.method_idx - c.m4) / p.method_scale, 2)) AS score
    FROM per_setting p JOIN cents c USING (setting_id, batch_date)
),
daily AS (
    SELECT setting_id, batch_date,
           count(*) FILTER (WHERE label = 1 AND coalesce(score > threshold, false)) AS tp,
           count(*) FILTER (WHERE label = 0 AND coalesce(score > threshold, false)) AS fp,
           count(*) FILTER (WHERE label = 1 AND NOT coalesce(score > threshold, false)) AS fn
    FROM sc WHERE label IN (0, 1) GROUP BY setting_id, batch_date
),
past AS (
    SELECT *, CAST(2 * sum(tp) OVER w AS HUGEINT) AS hits, greatest(CAST(sum(2 * tp + fp + fn) OVER w AS HUGEINT), 1) AS every
    FROM daily WINDOW w AS (PARTITION BY setting_id ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
chosen AS (
    SELECT * FROM past a WHERE hits IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM past b WHERE b.batch_date = a.batch_date
        AND (b.hits * a.every > a.hits * b.every OR (b.hits * a.every = a.hits * b.every AND b.setting_id < a.setting_id)))
)
SELECT batch_date, setting_id, CAST(hits AS DOUBLE) / CAST(every AS DOUBLE) AS past_f1, tp, fp, fn,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM chosen
