-- Each feed's twenty most recent lines.
SELECT feed_id,
  (row_number() OVER (PARTITION BY feed_id ORDER BY received_at DESC, delivery_id DESC, line_no))::INTEGER AS position,
  delivery_id, line_no, first_name, last_name, company_name, address, city
FROM (SELECT DISTINCT * FROM contact_rows)
QUALIFY position <= 20
