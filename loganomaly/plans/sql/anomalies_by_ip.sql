WITH {prelude}
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE prediction = 1) AS flagged, max(anomaly_score) AS max_score,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM scored GROUP BY ip
