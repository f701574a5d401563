-- Every target against every other target of its bucket.
WITH documents_read AS (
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
targets AS (SELECT feed_id, writes[1] AS bucket, writes[2] AS path FROM folders WHERE writes IS NOT NULL)
SELECT own.feed_id, own.bucket, own.path, count(*) FILTER (other.path = own.path) AS n_same,
  count(*) FILTER (other.path <> own.path) AS n_inside
FROM targets AS own JOIN targets AS other
  ON own.bucket = other.bucket AND own.feed_id <> other.feed_id AND starts_with(other.path, own.path)
GROUP BY ALL
