-- The first column in which each delivery has a forbidden character, and in how many named rows.
WITH cells AS (
  FROM (FROM contact_rows WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
  UNPIVOT (value FOR failed_column IN (company_name, city, address))
)
SELECT delivery_id, 'ERROR' AS log_level, failed_column, count(*) AS num_rows
FROM cells
WHERE contains(value, '@')
GROUP BY delivery_id, failed_column
QUALIFY row_number() OVER (
  PARTITION BY delivery_id ORDER BY list_position(['company_name', 'city', 'address'], failed_column)) = 1
