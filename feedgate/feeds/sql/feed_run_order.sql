-- The longest chain behind each feed that no loop reaches.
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
reaches (feed_id, upstream) AS (
  SELECT * FROM depends
  UNION
  SELECT reaches.feed_id, depends.upstream FROM reaches JOIN depends ON reaches.upstream = depends.feed_id
),
blocked_feeds AS (SELECT feed_id FROM reaches WHERE upstream IN (SELECT feed_id FROM reaches WHERE feed_id = upstream)),
chains (feed_id, length) AS (
  SELECT feed_id, 1 FROM feed_specs WHERE feed_id NOT IN (SELECT feed_id FROM depends)
  UNION
  SELECT depends.feed_id, length + 1 FROM chains JOIN depends ON depends.upstream = chains.feed_id
  WHERE depends.feed_id NOT IN (SELECT feed_id FROM blocked_feeds)
)
SELECT feed_id, (SELECT count(*) FROM depends WHERE depends.feed_id = feed_specs.feed_id) AS n_upstream,
  (SELECT max(length) FROM chains WHERE chains.feed_id = feed_specs.feed_id) AS wave,
  feed_id IN (SELECT feed_id FROM blocked_feeds) AS blocked
FROM feed_specs
