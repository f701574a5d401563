-- The export changes nothing.
SELECT * FROM audit_records
