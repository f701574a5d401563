-- The lines that cannot be read under their file's header.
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
headers AS (SELECT file_id, text AS header, fields AS names FROM split WHERE is_header)
SELECT file_id, line_no,
  CASE WHEN names IS NULL THEN 'bad_header' WHEN is_header THEN NULL WHEN line = '' THEN 'empty'
    WHEN line = header THEN 'repeated_header' WHEN fields IS NULL THEN 'bad_quoting'
    WHEN len(fields) < len(names) THEN 'too_few_fields' WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason,
  line
FROM split JOIN headers USING (file_id)
WHERE reason IS NOT NULL
