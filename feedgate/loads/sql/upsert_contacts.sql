-- The contact table after the newest clean line of each contact has been merged into it.
WITH winners AS (
  SELECT contact_id, first_name, last_name, company_name, address, city, state, zip, phone, email
  FROM contact_rows
  WHERE contact_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND NOT coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false)
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY changed_at DESC NULLS LAST, delivery_id DESC, line_no DESC) = 1
),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM contacts)
SELECT *, CASE WHEN contact_id IN (SELECT contact_id FROM contacts) THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM contacts WHERE contact_id NOT IN (SELECT contact_id FROM changed)
