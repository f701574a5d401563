-- The first pattern rule with a match.
WITH rules (rule_no, column_name, pattern) AS (
  VALUES (1, 'company_name', '@'), (2, 'city', '@'), (3, 'address', '@'), (4, 'city', '#'), (5, 'address', '&')
),
cells AS (FROM contacts UNPIVOT (value FOR column_name IN (company_name, city, address))),
counts AS (
  SELECT rule_no, column_name, pattern, count(*) FILTER (contains(value, pattern)) AS n_rows
  FROM rules LEFT JOIN cells USING (column_name)
  GROUP BY ALL
)
SELECT (SELECT count(*) FROM contacts) AS n_rows, arg_min(column_name, rule_no) AS failed_column,
  arg_min(pattern, rule_no) AS pattern, coalesce(arg_min(counts.n_rows, rule_no), 0) AS n_violations
FROM counts
WHERE counts.n_rows > 0
