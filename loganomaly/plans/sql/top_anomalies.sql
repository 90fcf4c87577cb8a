WITH {prelude}
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, event_time ASC NULLS LAST, ip ASC NULLS LAST,
                                        response_time ASC NULLS LAST, status ASC NULLS LAST) AS INTEGER) AS rank,
       ip, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time, anomaly_score AS score,
       response_time AS resp_time, CAST(status AS BIGINT) AS status
FROM scored WHERE prediction = 1
ORDER BY anomaly_score DESC, event_time ASC NULLS LAST, ip ASC NULLS LAST, response_time ASC NULLS LAST, status ASC NULLS LAST
LIMIT 10
