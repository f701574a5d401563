-- No separator, and null if either name is.
SELECT *, first_name || last_name AS FULLNAME FROM contacts
