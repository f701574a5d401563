-- Deliveries whose sorted lines equal those of a lower-numbered one.
WITH lines AS (
  SELECT DISTINCT delivery_id, line_no,
    to_json([contact_id::VARCHAR, changed_at::VARCHAR, first_name, last_name, company_name, address, city,
      state, zip, phone, email,
      credit_limit, signup_date, opt_in])::VARCHAR AS content
  FROM contact_rows
),
files AS (
  SELECT delivery_id, count(*) AS n_lines, string_agg(content, chr(10) ORDER BY content) AS contents
  FROM lines
  GROUP BY delivery_id
)
SELECT delivery_id, min(delivery_id) OVER (PARTITION BY contents) AS original_id, n_lines
FROM files
QUALIFY original_id < delivery_id
