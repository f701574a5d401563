-- Seconds since the run's previous record, per stage.
WITH records AS (SELECT DISTINCT * FROM audit_records),
steps AS (
  SELECT split_part(later.log_message, ':', 1) AS stage,
    (epoch_us(later.logged_at) - epoch_us(earlier.logged_at)) / 1e6 AS seconds
  FROM records AS later JOIN records AS earlier ON later.run_id = earlier.run_id AND later.seq::BIGINT - 1 = earlier.seq
  WHERE later.logged_at >= earlier.logged_at
)
SELECT stage, count(*) AS n_steps, avg(seconds) AS mean_seconds,
  list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
  list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds, max(seconds) AS max_seconds
FROM steps
GROUP BY stage
