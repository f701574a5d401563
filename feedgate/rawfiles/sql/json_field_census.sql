-- Every path and type in the valid JSON objects.
WITH RECURSIVE fields (file_id, line_no, path, value) AS (
  SELECT file_id, line_no, NULL::VARCHAR, line::JSON
  FROM json_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
  UNION ALL
  SELECT file_id, line_no, concat_ws('.', path, name), value -> ('/' || replace(replace(name, '~', '~0'), '/', '~1'))
  FROM (SELECT *, unnest(json_keys(value)) AS name FROM fields WHERE json_type(value) = 'OBJECT')
),
typed AS (
  SELECT DISTINCT file_id, line_no, path,
    CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
      WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
      ELSE lower(coalesce(json_type(value), 'null')) END AS json_type
  FROM fields
  WHERE path IS NOT NULL
)
SELECT path, json_type, count(*) AS n_records, count(DISTINCT file_id) AS n_files,
  count(nullif(json_type, 'null')) OVER (PARTITION BY path) > 1 AS clash
FROM typed
GROUP BY path, json_type
