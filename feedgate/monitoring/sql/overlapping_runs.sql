-- Every run against every earlier run of its feed.
WITH runs AS (
  SELECT feed_id, run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at FROM audit_records GROUP BY ALL
)
SELECT later.feed_id, later.run_id, later.started_at, count(*) AS n_active, max(earlier.ended_at) AS busy_until
FROM runs AS later JOIN runs AS earlier USING (feed_id)
WHERE (earlier.started_at, earlier.run_id) < (later.started_at, later.run_id) AND earlier.ended_at > later.started_at
GROUP BY ALL
