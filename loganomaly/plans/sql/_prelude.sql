-- Typed request features and per-landing-date scores, shared by the report SQL.
typed AS (
    SELECT
        file_id, line_no, batch_date, url, ip, method, label,
        "timestamp" AS time_text, status AS status_text, response_time AS latency_text,
        CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
             THEN try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time,
        CASE WHEN regexp_matches(response_time, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
             THEN TRY_CAST(regexp_replace(response_time, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latency_num,
        CASE WHEN regexp_matches(status, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
             THEN TRY_CAST(regexp_replace(status, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS status_num
    FROM access_logs
),
raw_typed AS (
    SELECT *,
        CASE WHEN isfinite(latency_num) THEN latency_num END AS response_time,
        CASE WHEN isfinite(status_num) AND status_num > -2147483649 AND status_num < 2147483648
             THEN CAST(trunc(status_num) AS INTEGER) END AS status
    FROM typed
),
features AS (
    SELECT
        batch_date, file_id, line_no, method, url, ip, event_time, label, response_time,
        CAST(hour(event_time) AS INTEGER) AS hour,
        CAST(CASE WHEN status >= 400 THEN 1 ELSE 0 END AS DOUBLE) AS is_error,
        CAST(CASE WHEN method = 'GET' THEN 0 WHEN method = 'POST' THEN 1 ELSE 2 END AS DOUBLE) AS method_idx,
        status
    FROM raw_typed
    WHERE event_time IS NOT NULL
),
centroids AS (
    SELECT batch_date, count(*) AS n_rows,
        coalesce(avg(response_time), 0.0) AS m1, coalesce(avg(hour), 0.0) AS m2,
        coalesce(avg(is_error), 0.0) AS m3, coalesce(avg(method_idx), 0.0) AS m4
    FROM features GROUP BY batch_date
),
scored_raw AS (
    SELECT f.*, sqrt(pow((f.response_time - c.m1) / 5000.0, 2) + pow((f.hour - c.m2) / 24.0, 2)
                   + pow((f.is_error - c.m3) * 5.0, 2) + pow((f.method_idx - c.m4) / 2.0, 2)) AS anomaly_score
    FROM features f JOIN centroids c USING (batch_date)
),
scored AS (
    SELECT *, CASE WHEN anomaly_score > 2.0 THEN 1 ELSE 0 END AS prediction, 0 AS cluster
    FROM scored_raw
)
