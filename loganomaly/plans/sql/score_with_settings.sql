WITH {prelude},
per_setting AS (
    SELECT s.setting_id, s.threshold, s.latency_scale, s.hour_scale, s.error_weight, s.method_scale,
           f.batch_date, f.response_time, f.hour, f.method_idx,
           CAST(CASE WHEN f.status >= s.error_floor THEN 1 ELSE 0 END AS DOUBLE) AS is_err
    FROM features f CROSS JOIN detector_settings s
),
cents AS (
    SELECT setting_id, batch_date, coalesce(avg(response_time), 0.0) AS m1, avg(hour) AS m2, avg(is_err) AS m3,
           avg(method_idx) AS m4
    FROM per_setting GROUP BY setting_id, batch_date
),
sc AS (
    SELECT p.setting_id, p.batch_date, p.threshold,
           sqrt(pow((p.response_time - c.m1) / p.latency_scale, 2) + pow((p.hour - c.m2) / p.hour_scale, 2)
                + pow((p.is_err - c.m3) * p.error_weight, 2) + pow((p.method_idx - c.m4) / p.method_scale, 2)) AS score
    FROM per_setting p JOIN cents c USING (setting_id, batch_date)
),
agg AS (
    SELECT setting_id, batch_date, count(*) AS valid_rows, count(*) FILTER (WHERE score > threshold) AS flagged,
           max(score) AS top_score
    FROM sc GROUP BY setting_id, batch_date
),
grid AS (SELECT s.setting_id, d.batch_date FROM detector_settings s CROSS JOIN (SELECT DISTINCT batch_date FROM access_logs) d)
SELECT g.setting_id, g.batch_date, coalesce(a.valid_rows, 0) AS valid_rows, coalesce(a.flagged, 0) AS flagged,
       a.top_score
FROM grid g LEFT JOIN agg a USING (setting_id, batch_date)
