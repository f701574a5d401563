SELECT step_no, NULL::BIGINT AS delivery_id, NULL::INTEGER AS line_no, contacts.*
FROM (VALUES (2), (4)) AS rolled_back (step_no), contacts
UNION ALL
SELECT 3, delivery_id, line_no, contact_id, first_name, last_name, company_name, address, city, state, zip, phone, email
FROM contact_rows
