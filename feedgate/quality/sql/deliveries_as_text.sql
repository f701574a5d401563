-- Every column as text.
SELECT COLUMNS(*)::VARCHAR FROM deliveries
