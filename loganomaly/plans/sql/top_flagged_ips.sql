WITH {prelude},
per_ip AS (SELECT ip, count(*) AS flagged FROM scored WHERE prediction = 1 GROUP BY ip),
total AS (SELECT count(*) AS n FROM scored WHERE prediction = 1)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, ip ASC NULLS LAST) AS INTEGER) AS rank, ip, flagged,
       flagged / (SELECT n FROM total) AS share
FROM per_ip ORDER BY flagged DESC, ip ASC NULLS LAST LIMIT 10
