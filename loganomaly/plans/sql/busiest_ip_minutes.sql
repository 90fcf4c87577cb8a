WITH {prelude},
per AS (
    SELECT ip, date_trunc('minute', event_time) AS minute, count(*) AS requests,
           count(*) FILTER (WHERE method_idx = 1.0) AS posts, count(*) FILTER (WHERE is_error = 1.0) AS errors
    FROM features GROUP BY ip, date_trunc('minute', event_time)
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip ASC NULLS LAST, minute ASC) AS INTEGER) AS rank,
       ip, minute, requests, posts, errors
FROM per ORDER BY requests DESC, ip ASC NULLS LAST, minute ASC LIMIT 100
