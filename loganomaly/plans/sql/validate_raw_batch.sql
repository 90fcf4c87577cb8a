WITH {prelude}
SELECT batch_date, count(*) AS n_rows,
    count(*) FILTER (WHERE time_text IS NULL) AS missing_time,
    count(*) FILTER (WHERE time_text IS NOT NULL AND event_time IS NULL) AS bad_time,
    count(*) FILTER (WHERE event_time IS NOT NULL AND status_text IS NOT NULL AND status IS NULL) AS bad_status,
    count(*) FILTER (WHERE event_time IS NOT NULL AND latency_text IS NOT NULL AND response_time IS NULL) AS bad_latency,
    count(*) FILTER (WHERE event_time IS NOT NULL AND latency_text IS NULL) AS missing_latency,
    count(*) FILTER (WHERE event_time IS NOT NULL AND method IS DISTINCT FROM 'GET' AND method IS DISTINCT FROM 'POST') AS odd_method,
    count(*) FILTER (WHERE event_time IS NOT NULL) AS accepted
FROM raw_typed GROUP BY batch_date
