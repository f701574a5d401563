-- The exact quantiles, which a histogram of lengths also gives.
WITH cells AS (
  FROM contact_rows UNPIVOT (value FOR column_name IN (first_name, last_name, company_name, address, city, email))
),
lengths AS (
  SELECT column_name, count(value) AS n_values, list(length(value)::INTEGER ORDER BY length(value)) AS sorted
  FROM (SELECT unnest(['first_name', 'last_name', 'company_name', 'address', 'city', 'email']) AS column_name)
  LEFT JOIN cells USING (column_name)
  GROUP BY column_name
)
SELECT column_name, n_values, sorted[(50 * n_values + 99) // 100] AS p50, sorted[(90 * n_values + 99) // 100] AS p90,
  sorted[(99 * n_values + 99) // 100] AS p99, sorted[n_values] AS max_length
FROM lengths
