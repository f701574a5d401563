-- The contacts of each delivery against those of its feed's previous one.
WITH pairs AS (
  SELECT delivery_id, lag(delivery_id) OVER (PARTITION BY feed_id ORDER BY landed_at, delivery_id) AS previous_id
  FROM deliveries
  QUALIFY previous_id IS NOT NULL
),
held AS (
  SELECT delivery_id AS held_in, contact_id, first_name, last_name, company_name, address, city, state, zip, phone, email
  FROM contact_rows
  WHERE contact_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY delivery_id, contact_id ORDER BY line_no DESC) = 1
),
later AS (SELECT * FROM pairs JOIN held ON held_in = delivery_id),
earlier AS (SELECT * FROM pairs JOIN held ON held_in = previous_id),
compared AS (
  SELECT delivery_id, contact_id, previous_id,
    CASE WHEN earlier.held_in IS NULL THEN 'added' WHEN later.held_in IS NULL THEN 'removed' ELSE 'changed' END AS change,
    concat_ws(',',
      CASE WHEN later.first_name IS DISTINCT FROM earlier.first_name THEN 'first_name' END,
      CASE WHEN later.last_name IS DISTINCT FROM earlier.last_name THEN 'last_name' END,
      CASE WHEN later.company_name IS DISTINCT FROM earlier.company_name THEN 'company_name' END,
      CASE WHEN later.address IS DISTINCT FROM earlier.address THEN 'address' END,
      CASE WHEN later.city IS DISTINCT FROM earlier.city THEN 'city' END,
      CASE WHEN later.state IS DISTINCT FROM earlier.state THEN 'state' END,
      CASE WHEN later.zip IS DISTINCT FROM earlier.zip THEN 'zip' END,
      CASE WHEN later.phone IS DISTINCT FROM earlier.phone THEN 'phone' END,
      CASE WHEN later.email IS DISTINCT FROM earlier.email THEN 'email' END) AS differing
  FROM later FULL JOIN earlier USING (delivery_id, previous_id, contact_id)
)
SELECT delivery_id, contact_id, previous_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE change <> 'changed' OR differing <> ''
