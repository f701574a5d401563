-- One row per delivered row and pattern rule that it matches.
WITH rules (rule_no, column_name, pattern) AS (
  VALUES (1, 'company_name', '@'), (2, 'city', '@'), (3, 'address', '@'), (4, 'city', '#'), (5, 'address', '&')
),
cells AS (FROM contact_rows UNPIVOT (value FOR column_name IN (company_name, city, address))),
matches AS (SELECT * FROM cells JOIN rules USING (column_name) WHERE regexp_matches(value, pattern))
SELECT delivery_id, line_no, feed_id, column_name, pattern, value
FROM matches
