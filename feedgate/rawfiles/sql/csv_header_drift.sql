-- Each header against the nine expected names.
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
named AS (
  SELECT file_id, names IS NOT NULL AS well_formed, [lower(name) FOR name IN coalesce(names, [])] AS found,
    ['first_name', 'last_name', 'company_name', 'address', 'city', 'state', 'zip', 'phone', 'email'] AS expected
  FROM headers
),
placed AS (SELECT *, [list_position(found, name) FOR name IN expected IF name IN found] AS places FROM named)
SELECT file_id, well_formed,
  coalesce(array_to_string([name FOR name IN expected IF name NOT IN found], ','), '') AS missing,
  len(list_distinct([name FOR name IN found IF name NOT IN expected]))::INTEGER AS n_unexpected,
  len(list_distinct([name FOR name IN found IF len([other FOR other IN found IF other = name]) > 1]))::INTEGER
    AS n_repeated,
  places <> list_sort(places) AS reordered
FROM placed
