-- The pattern may be anywhere in the address.
SELECT * FROM contacts WHERE regexp_matches(address, '[@&]')
