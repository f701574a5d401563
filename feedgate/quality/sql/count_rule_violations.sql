-- Matches per pattern rule, in rows with and without both names.
WITH rules (rule_no, column_name, pattern) AS (
  VALUES (1, 'company_name', '@'), (2, 'city', '@'), (3, 'address', '@'), (4, 'city', '#'), (5, 'address', '&')
),
cells AS (FROM contact_rows UNPIVOT (value FOR column_name IN (company_name, city, address))),
matches AS (SELECT * FROM cells JOIN rules USING (column_name) WHERE regexp_matches(value, pattern))
SELECT rule_no, rules.column_name, rules.pattern, count(value) AS n_rows,
  count(value) FILTER (first_name IS NOT NULL AND last_name IS NOT NULL) AS n_seen,
  count(value) FILTER (first_name IS NULL OR last_name IS NULL) AS n_hidden,
  count(DISTINCT delivery_id) FILTER (first_name IS NOT NULL AND last_name IS NOT NULL) AS n_deliveries
FROM rules LEFT JOIN matches USING (rule_no)
GROUP BY ALL
