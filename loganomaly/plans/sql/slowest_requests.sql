WITH {prelude}
SELECT CAST(row_number() OVER (ORDER BY response_time DESC, event_time ASC NULLS LAST, ip ASC NULLS LAST,
                                        status ASC NULLS LAST) AS INTEGER) AS rank,
       batch_date, ip, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time, response_time AS resp_time,
       CAST(status AS BIGINT) AS status, anomaly_score AS score, prediction
FROM scored WHERE response_time IS NOT NULL
ORDER BY response_time DESC, event_time ASC NULLS LAST, ip ASC NULLS LAST, status ASC NULLS LAST LIMIT 10
