-- The days of the period on which a scheduled feed had no good run.
WITH runs AS (
  SELECT feed_id, run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
    CASE WHEN bool_or(log_level = 'ERROR') THEN 'failed'
      WHEN bool_or(log_message = 'Run finished') THEN 'finished' ELSE 'incomplete' END AS outcome
  FROM audit_records
  GROUP BY feed_id, run_id
),
due AS (
  SELECT feed_id, unnest(generate_series(DATE '2024-02-15', DATE '2024-03-13', INTERVAL 1 DAY))::DATE AS day
  FROM feed_specs
  WHERE schedule IS NOT NULL
)
SELECT feed_id, day, count(*) FILTER (started_at::DATE = day) AS n_runs,
  (day - max(started_at::DATE) FILTER (outcome = 'finished' AND started_at::DATE < day))::INTEGER AS days_stale
FROM due LEFT JOIN runs USING (feed_id)
GROUP BY feed_id, day
HAVING count(*) FILTER (outcome = 'finished' AND started_at::DATE = day) = 0
