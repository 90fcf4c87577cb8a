WITH {prelude},
per AS (
    SELECT ip, event_time, count(*) AS n, count(*) FILTER (WHERE is_error = 1.0) AS errors
    FROM features WHERE ip IS NOT NULL GROUP BY ip, event_time
),
history AS (
    SELECT ip, event_time, sum(n) OVER recent AS requests_10m, sum(errors) OVER recent AS errors_10m,
           date_diff('second', lag(event_time) OVER (PARTITION BY ip ORDER BY event_time), event_time) AS seconds_since_previous
    FROM per
    WINDOW recent AS (PARTITION BY ip ORDER BY event_time RANGE BETWEEN INTERVAL 599 SECOND PRECEDING AND CURRENT ROW)
)
SELECT f.file_id, f.line_no, f.batch_date, f.ip, f.event_time, f.label,
       CAST(h.requests_10m AS BIGINT) AS requests_10m, CAST(h.errors_10m AS BIGINT) AS errors_10m, h.seconds_since_previous
FROM features f LEFT JOIN history h ON f.ip = h.ip AND f.event_time = h.event_time
