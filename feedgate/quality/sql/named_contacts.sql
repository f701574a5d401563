-- Empty and blank names stay.
SELECT * FROM contacts WHERE first_name IS NOT NULL AND last_name IS NOT NULL
