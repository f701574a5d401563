-- Gaps, distinct values, lengths and the commonest value of each text column.
WITH texts AS (SELECT * EXCLUDE (delivery_id, line_no, feed_id, received_at, contact_id, changed_at) FROM contact_rows),
cells AS (SELECT *, 1 AS one FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
top AS (
  SELECT column_name, value AS top_value, count(*) AS top_count
  FROM cells
  WHERE value IS NOT NULL
  GROUP BY column_name, value
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, count(one) - count(value) AS n_null, count(*) FILTER (value = '') AS n_empty,
  count(*) FILTER (regexp_full_match(value, ' +')) AS n_blank, count(DISTINCT value) AS n_distinct,
  min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
  avg(length(value)) AS avg_length, any_value(top_value) AS top_value, any_value(top_count) AS top_count
FROM (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (delivery_id, line_no, feed_id, received_at, contact_id,
  changed_at) FROM contact_rows))
LEFT JOIN cells USING (column_name) LEFT JOIN top USING (column_name)
GROUP BY column_name
