WITH {prelude}
SELECT url, count(*) AS requests, count(*) FILTER (WHERE prediction = 1) AS flagged, max(anomaly_score) AS max_score
FROM scored GROUP BY url
