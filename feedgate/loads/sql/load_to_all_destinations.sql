-- The named contacts once per destination, or none after a stop. CSV, the second, reads empty text back as null.
WITH kept AS (SELECT *, first_name || last_name AS FULLNAME FROM contacts WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
passed AS (
  FROM kept
  WHERE NOT EXISTS (FROM kept WHERE coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false))
)
SELECT 1 AS destination_no, * FROM passed
UNION ALL SELECT 2, contact_id, nullif(COLUMNS(* EXCLUDE (contact_id)), '') FROM passed
UNION ALL SELECT 3, * FROM passed
