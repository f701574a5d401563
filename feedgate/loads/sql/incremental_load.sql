-- Each clean line once, under the first run that could see it.
SELECT DISTINCT delivery_id, line_no, contact_id,
  CASE WHEN received_at < TIMESTAMP '2024-02-24' THEN 1 WHEN received_at < TIMESTAMP '2024-03-05' THEN 2 ELSE 3 END
    AS run_no,
  first_name || last_name AS FULLNAME
FROM contact_rows
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
  AND NOT coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false)
