WITH {prelude},
placed AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS start FROM features),
per AS (
    SELECT start, CAST(count(DISTINCT ip) FILTER (WHERE status >= 500) AS HUGEINT) AS hit FROM placed GROUP BY start
),
total AS (SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(hit) AS HUGEINT) AS s, CAST(sum(hit * hit) AS HUGEINT) AS q FROM per),
down AS (
    SELECT start, start - row_number() OVER (ORDER BY start) * INTERVAL 5 MINUTE AS outage
    FROM per CROSS JOIN total
    WHERE hit >= 2 AND n * hit > s AND (n * hit - s) * (n * hit - s) > 9 * (n * q - s * s)
)
SELECT min(start) AS start_time, max(start) + INTERVAL 5 MINUTE AS end_time,
       count(DISTINCT ip) FILTER (WHERE status >= 500) AS clients, count(*) FILTER (WHERE status >= 500) AS failures, count(*) AS requests
FROM placed JOIN down USING (start) GROUP BY outage
