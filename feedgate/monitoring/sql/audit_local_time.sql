-- Each record once, five and a half hours ahead of UTC.
SELECT DISTINCT run_id, seq, strftime(logged_at + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS local_time,
  local_time || ' IST, ' || log_level || ', ' || log_message AS log_line
FROM audit_records
