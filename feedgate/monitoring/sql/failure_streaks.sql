-- Consecutive bad runs share the difference between their place among all runs and among bad ones.
WITH runs AS (
  SELECT feed_id, run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
    CASE WHEN bool_or(log_level = 'ERROR') THEN 'failed'
      WHEN bool_or(log_message = 'Run finished') THEN 'finished' ELSE 'incomplete' END AS outcome
  FROM audit_records
  GROUP BY feed_id, run_id
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY started_at, run_id) AS place FROM runs),
bad AS (
  SELECT *, place - row_number() OVER (PARTITION BY feed_id ORDER BY place) AS streak
  FROM numbered
  WHERE outcome <> 'finished'
),
streaks AS (
  SELECT feed_id, arg_min(run_id, place) AS first_run_id, arg_max(run_id, place) AS last_run_id, count(*) AS n_runs,
    min(started_at) AS began_at, max(place) + 1 AS place
  FROM bad
  GROUP BY feed_id, streak
)
SELECT feed_id, first_run_id, last_run_id, n_runs, began_at, ended_at AS recovered_at
FROM streaks LEFT JOIN numbered USING (feed_id, place)
