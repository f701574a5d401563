-- Each cap applies to what the rule before it left.
WITH first_capped AS (SELECT * FROM contacts WHERE first_name IS NOT NULL ORDER BY contact_id LIMIT 100),
standard AS (SELECT * FROM first_capped WHERE last_name IS NOT NULL ORDER BY contact_id LIMIT 100),
stop_skip AS (SELECT * FROM first_capped WHERE last_name IS NOT NULL ORDER BY contact_id LIMIT 50),
passing AS (
  SELECT 'standard' AS trial, * FROM standard WHERE NOT EXISTS (
    FROM standard WHERE coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false))
  UNION ALL
  SELECT 'stop_skip', * FROM stop_skip WHERE NOT EXISTS (
    FROM stop_skip WHERE coalesce(contains(company_name, '@') OR contains(city, '#') OR contains(address, '&'), false))
)
SELECT trial, contact_id, first_name, last_name, company_name, address, city, first_name || last_name AS FULLNAME
FROM passing
