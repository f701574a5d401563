-- The named lines of each feed's last passing delivery.
WITH kept AS (SELECT DISTINCT * FROM contact_rows WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
last_passing AS (
  SELECT feed_id, delivery_id
  FROM deliveries
  WHERE delivery_id NOT IN (
    SELECT delivery_id FROM kept WHERE coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false))
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY landed_at DESC, delivery_id DESC) = 1
)
SELECT last_passing.feed_id, delivery_id, line_no, contact_id, first_name, last_name, company_name, address, city,
  first_name || last_name AS FULLNAME
FROM last_passing JOIN kept USING (delivery_id)
