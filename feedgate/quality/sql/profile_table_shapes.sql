-- Rows and top-level columns of each source table.
SELECT 'contacts' AS table_name, (SELECT count(*) FROM contacts) AS num_rows, count(*)::INTEGER AS num_cols,
  string_agg(column_name, ',') AS column_names
FROM (DESCRIBE contacts)
UNION ALL
SELECT 'contact_rows' AS table_name, (SELECT count(*) FROM contact_rows) AS num_rows, count(*)::INTEGER AS num_cols,
  string_agg(column_name, ',') AS column_names
FROM (DESCRIBE contact_rows)
UNION ALL
SELECT 'company_records' AS table_name, (SELECT count(*) FROM company_records) AS num_rows, count(*)::INTEGER AS num_cols,
  string_agg(column_name, ',') AS column_names
FROM (DESCRIBE company_records)
UNION ALL
SELECT 'audit_records' AS table_name, (SELECT count(*) FROM audit_records) AS num_rows, count(*)::INTEGER AS num_cols,
  string_agg(column_name, ',') AS column_names
FROM (DESCRIBE audit_records)
UNION ALL
SELECT 'lineitem' AS table_name, (SELECT count(*) FROM lineitem) AS num_rows, count(*)::INTEGER AS num_cols,
  string_agg(column_name, ',') AS column_names
FROM (DESCRIBE lineitem)
