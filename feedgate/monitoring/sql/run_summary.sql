-- One row per run.
SELECT feed_id, run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
  (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS seconds, count(*) AS n_records,
  CASE WHEN bool_or(log_level = 'ERROR') THEN 'failed'
    WHEN bool_or(log_message = 'Run finished') THEN 'finished' ELSE 'incomplete' END AS outcome,
  (first(log_message[12:] ORDER BY seq) FILTER (regexp_full_match(log_message, 'Rows read: [0-9]{1,18}')))::BIGINT
    AS rows_read,
  first(log_message ORDER BY seq) FILTER (log_level = 'ERROR') AS error
FROM (SELECT DISTINCT * FROM audit_records)
GROUP BY feed_id, run_id
