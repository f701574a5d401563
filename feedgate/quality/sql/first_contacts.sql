-- The twenty lowest ids.
SELECT * FROM contacts ORDER BY contact_id LIMIT 20
