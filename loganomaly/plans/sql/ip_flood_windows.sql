WITH {prelude},
per AS (
    SELECT ip, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, count(*) AS requests
    FROM features WHERE ip IS NOT NULL GROUP BY ALL
),
total AS (
    SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(requests) AS HUGEINT) AS s,
           CAST(sum(requests * requests) AS HUGEINT) AS q, avg(requests) + 3 * stddev_pop(requests) AS rate FROM per
)
SELECT ip, window_start, requests, rate
FROM per CROSS JOIN total
WHERE n * requests > s AND (n * requests - s) * (n * requests - s) > 9 * (n * q - s * s)
