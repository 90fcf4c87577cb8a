WITH {prelude},
lenient AS (
    SELECT *, try_strptime(concat_ws(' ', lpad(p[1], 4, '0'), p[2], p[3], p[4], p[5], p[6]), '%Y %m %d %H %M %S') AS fixed
    FROM (
        SELECT *, string_split(regexp_replace(time_text,
            '^ *(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2}):(\d{1,2})($|[^0-9](.|\n)*$)', '\1,\2,\3,\4,\5,\6'), ',') AS p
        FROM raw_typed
        WHERE event_time IS NULL AND regexp_matches(time_text, '^ *\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}:\d{1,2}($|[^0-9])')
    )
),
more AS (
    SELECT batch_date, event_time, response_time, hour, is_error, method_idx FROM features
    UNION ALL
    SELECT batch_date, fixed, response_time, CAST(hour(fixed) AS INTEGER), CAST(CASE WHEN status >= 400 THEN 1 ELSE 0 END AS DOUBLE),
           CAST(CASE WHEN method = 'GET' THEN 0 WHEN method = 'POST' THEN 1 ELSE 2 END AS DOUBLE)
    FROM lenient WHERE fixed IS NOT NULL
),
means AS (
    SELECT batch_date, coalesce(avg(response_time), 0.0) AS m1, avg(hour) AS m2, avg(is_error) AS m3, avg(method_idx) AS m4
    FROM more GROUP BY batch_date
),
after AS (
    SELECT batch_date, count(*) FILTER (
        WHERE sqrt(pow((response_time - m1) / 5000.0, 2) + pow((hour - m2) / 24.0, 2)
                   + pow((is_error - m3) * 5.0, 2) + pow((method_idx - m4) / 2.0, 2)) > 2.0) AS flagged_after
    FROM more JOIN means USING (batch_date) GROUP BY batch_date
),
held AS (SELECT batch_date, count(*) AS quarantined FROM raw_typed WHERE event_time IS NULL GROUP BY batch_date),
mended AS (SELECT batch_date, count(*) AS repaired FROM lenient WHERE fixed IS NOT NULL GROUP BY batch_date),
before AS (SELECT batch_date, count(*) FILTER (WHERE prediction = 1) AS flagged_before FROM scored GROUP BY batch_date)
SELECT batch_date, coalesce(quarantined, 0) AS quarantined, coalesce(repaired, 0) AS repaired,
       coalesce(quarantined, 0) - coalesce(repaired, 0) AS remaining,
       coalesce(flagged_before, 0) AS flagged_before, coalesce(flagged_after, 0) AS flagged_after
FROM (SELECT DISTINCT batch_date FROM access_logs)
LEFT JOIN held USING (batch_date) LEFT JOIN mended USING (batch_date) LEFT JOIN before USING (batch_date) LEFT JOIN after USING (batch_date)
