-- Four runs; the target after each is what the last passing run wrote.
WITH lines AS (
  SELECT delivery_id, length(first_name || last_name) AS chars,
    chars IS NOT NULL AND coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false) AS offends
  FROM contact_rows
),
repaired AS (SELECT * FROM lines WHERE delivery_id NOT IN (SELECT delivery_id FROM lines WHERE offends)),
inputs AS (
  SELECT 1 AS run_no, length(first_name || last_name) AS chars,
    chars IS NOT NULL AND coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false) AS offends
  FROM contacts
  UNION ALL SELECT 2, chars, offends FROM lines
  UNION ALL SELECT 3, chars, offends FROM repaired
  UNION ALL SELECT 4, chars, offends FROM repaired
),
runs AS (
  SELECT run_no, count(offends) AS source_rows, count(*) FILTER (offends) = 0 AS passed,
    count(chars) AS kept_rows, coalesce(sum(chars), 0)::BIGINT AS kept_chars
  FROM (VALUES (1), (2), (3), (4)) AS planned (run_no) LEFT JOIN inputs USING (run_no)
  GROUP BY run_no
)
SELECT run_no, CASE WHEN passed THEN 'loaded' ELSE 'stopped' END AS outcome, source_rows,
  coalesce(arg_max(kept_rows, run_no) FILTER (passed) OVER (ORDER BY run_no), 0) AS target_rows,
  coalesce(arg_max(kept_chars, run_no) FILTER (passed) OVER (ORDER BY run_no), 0) AS name_chars
FROM runs
