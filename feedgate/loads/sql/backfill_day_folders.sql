-- Clean lines per day and feed, with two more rules in the rebuilt week.
SELECT day, feed_id, count(*) AS n_lines, count(DISTINCT delivery_id) AS n_deliveries,
  count(DISTINCT contact_id) AS n_contacts
FROM (SELECT DISTINCT *, received_at::DATE AS day FROM contact_rows)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
  AND NOT coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false)
  AND NOT (day BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
    AND coalesce(contains(city, '#') OR contains(address, '&'), false))
GROUP BY ALL
