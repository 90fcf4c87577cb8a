WITH {prelude}
SELECT file_id, line_no, batch_date, time_text AS "timestamp", ip, method, url, status_text AS status,
       latency_text AS response_time, label,
       CASE WHEN time_text IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM raw_typed WHERE event_time IS NULL
