-- A delivery is emptied by the rule that drops its longest-lasting row.
WITH lines AS (
  SELECT delivery_id,
    list_position([first_name, last_name, company_name, address, city, state, zip, phone, email], NULL) AS dropped_at
  FROM contact_rows
)
SELECT delivery_id, count(*) AS n_rows,
  ['first_name', 'last_name', 'company_name', 'address', 'city', 'state', 'zip', 'phone', 'email'][max(dropped_at)]
    AS failed_column
FROM lines
GROUP BY delivery_id
HAVING count(dropped_at) = count(*)
