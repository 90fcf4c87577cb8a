WITH pos AS (SELECT file_id, line_no FROM access_logs UNION ALL SELECT file_id, line_no FROM log_lines),
per AS (SELECT file_id, count(*) AS n_rows, count(DISTINCT line_no) AS distinct_lines FROM pos GROUP BY file_id),
named AS (SELECT *, regexp_extract(path, '[^/]*$', 0) AS name FROM landed_files)
SELECT n.file_id, n.batch_date, n.path, n.size_bytes, coalesce(per.n_rows, 0) AS n_rows,
       coalesce(per.distinct_lines, 0) AS distinct_lines,
       (n.name LIKE '%.json' OR n.name LIKE '%.jsonl') AND NOT starts_with(n.name, '.') AND n.size_bytes > 0 AS is_data
FROM named n LEFT JOIN per USING (file_id)
