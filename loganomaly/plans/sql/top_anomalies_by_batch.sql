WITH {prelude},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY anomaly_score DESC, event_time ASC NULLS LAST,
                                 ip ASC NULLS LAST, response_time ASC NULLS LAST, status ASC NULLS LAST) AS rk
    FROM scored WHERE prediction = 1
)
SELECT batch_date, CAST(rk AS INTEGER) AS rank, ip, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time,
       anomaly_score AS score, response_time AS resp_time, CAST(status AS BIGINT) AS status
FROM ranked WHERE rk <= 10
