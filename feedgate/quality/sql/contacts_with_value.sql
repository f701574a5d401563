-- Empty and blank emails stay.
SELECT * FROM contacts WHERE email IS NOT NULL
