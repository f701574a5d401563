-- The named lines of the files that have usable headers and no forbidden character.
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
contacts_read AS (
  SELECT file_id, line_no,
    nullif(fields[list_position(found, 'first_name')], '') AS first_name,
    nullif(fields[list_position(found, 'last_name')], '') AS last_name,
    nullif(fields[list_position(found, 'company_name')], '') AS company_name,
    nullif(fields[list_position(found, 'address')], '') AS address,
    nullif(fields[list_position(found, 'city')], '') AS city
  FROM (SELECT *, [lower(name) FOR name IN names] AS found FROM records)
  WHERE list_sort([name FOR name IN found IF name IN ('first_name', 'last_name', 'company_name', 'address', 'city')])
    = ['address', 'city', 'company_name', 'first_name', 'last_name']
),
kept AS (SELECT * FROM contacts_read WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT *, first_name || last_name AS FULLNAME
FROM kept
WHERE file_id NOT IN (
  SELECT file_id FROM kept WHERE coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false)
)
