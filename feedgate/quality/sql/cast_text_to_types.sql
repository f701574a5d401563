-- Amounts, dates and flags that are spelled strictly, and the columns that are not.
WITH trimmed AS (
  SELECT delivery_id, line_no, nullif(trim(credit_limit, ' '), '') AS amount, nullif(trim(signup_date, ' '), '') AS day,
    nullif(trim(opt_in, ' '), '') AS flag
  FROM contact_rows
)
SELECT delivery_id, line_no,
  CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
    THEN TRY_CAST(TRY_CAST(amount AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) END AS credit_limit,
  CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day >= '0001' THEN TRY_CAST(day AS DATE) END
    AS signup_date,
  CASE WHEN lower(flag) IN ('t', 'true', 'y', 'yes', '1') THEN true
    WHEN lower(flag) IN ('f', 'false', 'n', 'no', '0') THEN false END AS opt_in,
  concat_ws(',',
    CASE WHEN amount IS NOT NULL AND credit_limit IS NULL THEN 'credit_limit' END,
    CASE WHEN day IS NOT NULL AND signup_date IS NULL THEN 'signup_date' END,
    CASE WHEN flag IS NOT NULL AND opt_in IS NULL THEN 'opt_in' END) AS failed_columns
FROM trimmed
