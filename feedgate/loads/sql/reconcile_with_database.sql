-- Contacts that only one side has, and the fields in which the two sides differ.
WITH sent AS (
  SELECT contact_id, first_name, last_name, company_name, address, city, state, zip, phone, email
  FROM contact_rows
  WHERE contact_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY changed_at DESC NULLS LAST, delivery_id DESC, line_no DESC) = 1
),
stored_fields AS (FROM contacts UNPIVOT INCLUDE NULLS (database_value FOR column_name IN (COLUMNS(* EXCLUDE contact_id)))),
sent_fields AS (FROM sent UNPIVOT INCLUDE NULLS (delivered_value FOR column_name IN (COLUMNS(* EXCLUDE contact_id))))
SELECT contact_id, column_name, 'different' AS status, database_value, delivered_value
FROM stored_fields JOIN sent_fields USING (contact_id, column_name)
WHERE database_value IS DISTINCT FROM delivered_value
UNION ALL
SELECT contact_id, '*', 'only_database', NULL, NULL FROM contacts ANTI JOIN sent USING (contact_id)
UNION ALL
SELECT contact_id, '*', 'only_delivered', NULL, NULL FROM sent ANTI JOIN contacts USING (contact_id)
