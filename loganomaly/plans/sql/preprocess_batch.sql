WITH {prelude}
SELECT ip, event_time, label, response_time, hour, is_error, method_idx, status
FROM features WHERE batch_date = (SELECT min(batch_date) FROM access_logs)
