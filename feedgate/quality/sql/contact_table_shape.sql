-- Rows and columns of the contact table.
SELECT (SELECT count(*) FROM contacts) AS num_rows, count(*)::INTEGER AS num_cols,
  string_agg(column_name, ',') AS column_names
FROM (DESCRIBE contacts)
