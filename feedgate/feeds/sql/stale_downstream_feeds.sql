-- A breadth-first search from the feeds whose last run failed.
WITH RECURSIVE documents_read AS (
  SELECT feed_id, CASE WHEN json_valid(spec) THEN CASE WHEN json_type(spec) = 'OBJECT' THEN spec::JSON END END AS doc
  FROM feed_specs
),
sides AS (
  SELECT feed_id, doc, doc -> '$.source' AS source,
    CASE WHEN json_type(doc, '$.destination') = 'ARRAY' THEN doc -> '$.destination[0]' ELSE doc -> '$.destination' END
      AS target
  FROM documents_read
),
folders AS (
  SELECT *,
    CASE WHEN json_type(source, '$.details.bucket') = 'VARCHAR' AND json_type(source, '$.details.path') = 'VARCHAR'
      AND (source ->> '$.details.bucket') NOT IN ('', 'None') AND (source ->> '$.details.path') NOT IN ('', 'None')
      THEN [source ->> '$.details.bucket', source ->> '$.details.path'] END AS reads,
    CASE WHEN json_type(target, '$.details.bucket') = 'VARCHAR' AND json_type(target, '$.details.path') = 'VARCHAR'
      AND (target ->> '$.details.bucket') NOT IN ('', 'None') AND (target ->> '$.details.path') NOT IN ('', 'None')
      THEN [target ->> '$.details.bucket', target ->> '$.details.path'] END AS writes
  FROM sides
),
depends AS (SELECT reader.feed_id, writer.feed_id AS upstream FROM folders AS reader JOIN folders AS writer
  ON reader.reads = writer.writes),
runs AS (
  SELECT feed_id, run_id, min(logged_at) AS started_at, bool_or(log_level = 'ERROR') AS failed
  FROM audit_records
  GROUP BY feed_id, run_id
),
last_runs AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY started_at DESC, run_id DESC) = 1
),
stale (feed_id, hops, cause_feed_id) USING KEY (feed_id) AS (
  SELECT feed_id, 0, feed_id FROM last_runs JOIN feed_specs USING (feed_id) WHERE failed
  UNION ALL
  SELECT depends.feed_id, min(hops) + 1, min(cause_feed_id)
  FROM stale JOIN depends ON depends.upstream = stale.feed_id
  WHERE depends.feed_id NOT IN (SELECT feed_id FROM recurring.stale)
  GROUP BY depends.feed_id
)
SELECT * FROM stale
