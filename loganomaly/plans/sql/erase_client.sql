-- Records and lines that name 10.66.13.7, and the results with and without these records.
WITH records AS (
    SELECT *, regexp_matches(concat_ws(' | ', "timestamp", ip, method, url, status, response_time),
                             '(^|[^0-9])0*10\.66\.13\.7([^0-9]|$)') AS named
    FROM access_logs
),
lines AS (
    SELECT batch_date, regexp_matches(line, '(^|[^0-9])0*10\.66\.13\.7([^0-9]|$)') AS named FROM log_lines
),
before AS (
    WITH {prelude}
    SELECT batch_date, count(*) FILTER (prediction = 1) AS flagged FROM scored GROUP BY batch_date
),
remaining AS (
    WITH access_logs AS (SELECT * EXCLUDE (named) FROM records WHERE NOT named), {prelude}
    SELECT batch_date, count(*) AS n, count(*) FILTER (prediction = 1) AS flagged FROM scored GROUP BY batch_date
),
erased AS (
    SELECT batch_date, sum(record) AS records_erased, sum(line) AS lines_erased
    FROM (SELECT batch_date, named::INT AS record, 0 AS line FROM records UNION ALL SELECT batch_date, 0, named::INT FROM lines)
    GROUP BY batch_date
)
SELECT batch_date, CAST(records_erased AS BIGINT) AS records_erased, CAST(lines_erased AS BIGINT) AS lines_erased,
       coalesce(r.n, 0) AS results_left, coalesce(b.flagged, 0) AS flagged_before, coalesce(r.flagged, 0) AS flagged_after
FROM erased LEFT JOIN before b USING (batch_date) LEFT JOIN remaining r USING (batch_date)
