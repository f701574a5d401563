-- The named contacts, or none if one of them has the character forbidden in that column.
WITH kept AS (SELECT * FROM contacts WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT *, first_name || last_name AS FULLNAME
FROM kept
WHERE NOT EXISTS (FROM kept WHERE coalesce(contains(company_name, '@') OR contains(city, '#') OR contains(address, '&'), false))
