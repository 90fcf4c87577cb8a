WITH named AS (SELECT batch_date, size_bytes, regexp_extract(path, '[^/]*$', 0) AS name FROM landed_files),
flagged AS (
    SELECT *, (name LIKE '%.json' OR name LIKE '%.jsonl') AND NOT starts_with(name, '.') AND size_bytes > 0 AS is_data
    FROM named
)
SELECT batch_date, count(*) FILTER (WHERE contains(name, '.json')) AS listed_json,
       count(*) FILTER (WHERE is_data) AS data_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE is_data), 0) AS BIGINT) AS bytes
FROM flagged GROUP BY batch_date
