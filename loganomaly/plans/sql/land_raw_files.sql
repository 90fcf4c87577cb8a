SELECT line FROM log_lines WHERE batch_date = (SELECT min(batch_date) FROM log_lines)
