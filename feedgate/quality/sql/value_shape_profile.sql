-- How often each spelling occurs in four columns.
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[a-zA-Z]', 'a', 'g') AS shape,
  count(*) AS n_rows, count(DISTINCT feed_id) AS n_feeds,
  count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, min(value) AS example
FROM contact_rows UNPIVOT (value FOR column_name IN (zip, phone, credit_limit, signup_date))
GROUP BY column_name, shape
