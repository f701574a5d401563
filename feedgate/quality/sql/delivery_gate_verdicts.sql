-- The first Stop rule that each delivery fails.
WITH ids AS (SELECT delivery_id FROM deliveries UNION SELECT delivery_id FROM contact_rows),
lines AS (SELECT *, first_name IS NOT NULL AND last_name IS NOT NULL AS kept FROM contact_rows),
counted AS (
  SELECT delivery_id, count(line_no) AS n_rows, count(first_name) AS n_first, count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (kept AND contains(company_name, '@')) AS in_company,
    count(*) FILTER (kept AND contains(city, '#')) AS in_city,
    count(*) FILTER (kept AND contains(address, '&')) AS in_address
  FROM ids LEFT JOIN lines USING (delivery_id)
  GROUP BY delivery_id
)
SELECT delivery_id, n_rows, n_kept,
  CASE WHEN n_first = 0 THEN 'no_rows_left' WHEN in_company + in_city + in_address > 0 THEN 'forbidden_pattern'
    ELSE 'passed' END AS verdict,
  CASE WHEN n_first = 0 THEN 'first_name' WHEN in_company > 0 THEN 'company_name' WHEN in_city > 0 THEN 'city'
    WHEN in_address > 0 THEN 'address' END AS failed_column,
  CASE WHEN in_company > 0 THEN in_company WHEN in_city > 0 THEN in_city ELSE in_address END AS n_violations
FROM counted
