-- The first type that fits all non-empty values of each file's columns.
WITH texts AS (
  SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    CASE WHEN is_header AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS text
  FROM csv_lines
),
split AS (
  SELECT *,
    CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
      CASE WHEN starts_with(field, '"') THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
      FOR field IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
  FROM texts
),
headers AS (SELECT file_id, text AS header, fields AS names FROM split WHERE is_header),
records AS (
  SELECT * FROM split JOIN headers USING (file_id) WHERE NOT is_header AND text <> header AND len(fields) = len(names)
),
columns AS (SELECT file_id, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers),
cells AS (SELECT file_id, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS value FROM records),
typed AS (
  SELECT file_id, position::INTEGER AS position, column_name, count(value) AS n_values,
    CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{1,18}')) THEN 'bigint'
      WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
      WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
      WHEN bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value >= '0001'
        AND TRY_CAST(value AS DATE) IS NOT NULL) FILTER (value IS NOT NULL) THEN 'date'
      ELSE 'string' END AS inferred_type,
    bool_or(regexp_matches(value, '^0[0-9]')) AS leading_zero
  FROM columns LEFT JOIN cells USING (file_id, position)
  GROUP BY ALL
)
SELECT * EXCLUDE leading_zero, inferred_type IN ('bigint', 'double') AND leading_zero AS loses_zeros
FROM typed
