-- Each line once, with all the rules that it fails.
WITH judged AS (
  SELECT DISTINCT *,
    nullif(concat_ws(',',
      CASE WHEN first_name IS NULL THEN 'first_name_null' END,
      CASE WHEN last_name IS NULL THEN 'last_name_null' END,
      CASE WHEN contains(company_name, '@') THEN 'company_name_at' END,
      CASE WHEN contains(city, '@') THEN 'city_at' END,
      CASE WHEN contains(address, '@') THEN 'address_at' END), '') AS reasons
  FROM contact_rows
)
SELECT delivery_id, line_no, CASE WHEN reasons IS NULL THEN 'loaded' ELSE 'quarantined' END AS target, reasons,
  CASE WHEN reasons IS NULL THEN first_name || last_name END AS FULLNAME
FROM judged
