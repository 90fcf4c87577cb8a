WITH {prelude},
hit AS (SELECT * FROM scored WHERE prediction = 1),
marked AS (
    SELECT *, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM hit WINDOW w AS (PARTITION BY ip ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS incident FROM marked
)
SELECT ip, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors, max(anomaly_score) AS max_score
FROM numbered GROUP BY ip, incident
