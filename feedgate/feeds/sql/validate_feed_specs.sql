-- The first problem of each description.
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
)
SELECT feed_id,
  CASE WHEN doc IS NULL THEN 'unreadable'
    WHEN json_type(source) IS DISTINCT FROM 'OBJECT' THEN 'no_source'
    WHEN json_type(target) IS DISTINCT FROM 'OBJECT' THEN 'no_target'
    WHEN lower(source ->> '$.connector') IS DISTINCT FROM 's3' OR lower(target ->> '$.connector') IS DISTINCT FROM 's3'
      THEN 'connector'
    WHEN NOT list_has_all(['csv', 'json', 'parquet', 'orc', 'avro'],
      [coalesce(lower(side ->> '$.details.filetype'), '') FOR side IN [source, target]]) THEN 'filetype'
    WHEN reads IS NULL OR writes IS NULL THEN 'location'
    WHEN (target ->> '$.mode') NOT IN ('overwrite', 'errorifexists') THEN 'mode'
    WHEN reads[1] = writes[1] AND starts_with(reads[2], writes[2]) THEN 'overwrites_source'
    WHEN json_array_length(doc, '$.destination') > 1 THEN 'extra_destinations' END AS problem
FROM folders
