SELECT DISTINCT ON (file_id, line_no) file_id, line_no, batch_date, "timestamp", ip, method, url, status,
       response_time, label
FROM access_logs
