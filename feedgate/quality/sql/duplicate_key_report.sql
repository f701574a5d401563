-- Contacts on several lines of one delivery.
SELECT delivery_id, contact_id, count(*) AS n_lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
  count(DISTINCT to_json([first_name, last_name, company_name, address, city, state, zip, phone, email,
    credit_limit, signup_date, opt_in])) AS n_versions
FROM (SELECT DISTINCT * FROM contact_rows)
WHERE contact_id IS NOT NULL
GROUP BY delivery_id, contact_id
HAVING count(*) > 1
