-- The named contacts as text read back from CSV, or none after a stop.
WITH kept AS (SELECT *, first_name || last_name AS FULLNAME FROM contacts WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM kept
WHERE NOT EXISTS (FROM kept WHERE coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false))
