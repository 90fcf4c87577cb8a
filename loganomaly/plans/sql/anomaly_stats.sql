WITH {prelude}
SELECT CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS total_anomalies, 'success' AS status FROM scored
