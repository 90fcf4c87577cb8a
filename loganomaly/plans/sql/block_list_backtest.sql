WITH {prelude},
dates AS (SELECT DISTINCT batch_date FROM access_logs),
grid AS (
    SELECT batch_date, min_flagged FROM dates, (SELECT unnest([1, 3, 10, 30, 100]) AS min_flagged)
    WHERE batch_date > (SELECT min(batch_date) FROM dates)
),
daily AS (SELECT batch_date, ip, count(*) AS n FROM scored WHERE prediction = 1 AND ip IS NOT NULL GROUP BY ALL),
lists AS (
    SELECT g.batch_date, g.min_flagged, d.ip FROM grid g JOIN daily d ON d.batch_date < g.batch_date
    GROUP BY ALL HAVING sum(d.n) >= g.min_flagged
),
listed AS (SELECT batch_date, min_flagged, count(*) AS listed FROM lists GROUP BY ALL),
seen AS (
    SELECT g.batch_date, g.min_flagged, count(l.ip) AS blocked, count(l.ip) FILTER (WHERE s.label = 1) AS attacks_stopped,
           count(*) FILTER (WHERE s.label = 1 AND l.ip IS NULL) AS attacks_missed, count(l.ip) FILTER (WHERE s.label = 0) AS normal_blocked
    FROM grid g JOIN scored s USING (batch_date)
    LEFT JOIN lists l ON l.batch_date = g.batch_date AND l.min_flagged = g.min_flagged AND l.ip = s.ip
    GROUP BY ALL
)
SELECT batch_date, min_flagged, coalesce(listed, 0) AS listed, coalesce(blocked, 0) AS blocked, coalesce(attacks_stopped, 0) AS attacks_stopped,
       coalesce(attacks_missed, 0) AS attacks_missed, coalesce(normal_blocked, 0) AS normal_blocked
FROM grid LEFT JOIN listed USING (batch_date, min_flagged) LEFT JOIN seen USING (batch_date, min_flagged)
