-- A version opens wherever the tracked fields differ from those of the edit before.
WITH edits AS (
  SELECT contact_id, changed_at, company_name, address, city, state, zip,
    to_json([company_name, address, city, state, zip])::VARCHAR AS fields
  FROM contact_rows
  WHERE contact_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contact_id, changed_at ORDER BY delivery_id DESC, line_no DESC) = 1
),
opening AS (
  SELECT * FROM edits QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY contact_id ORDER BY changed_at)
)
SELECT contact_id, (row_number() OVER in_time)::INTEGER AS version_no, company_name, address, city, state, zip,
  changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM opening
WINDOW in_time AS (PARTITION BY contact_id ORDER BY changed_at)
