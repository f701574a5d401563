-- Empty text reads back as null.
SELECT contact_id, nullif(COLUMNS(* EXCLUDE contact_id), '') FROM contacts
