-- All pairs of a zip. DuckDB counts edits in bytes, so a pair's letters are first mapped to single bytes.
WITH names AS (
  SELECT contact_id, zip, lower(first_name || last_name) AS name
  FROM contacts
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND zip IS NOT NULL
),
pairs AS (
  SELECT a.contact_id AS left_id, b.contact_id AS right_id, a.zip, a.name AS left_name, b.name AS right_name,
    array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS letters,
    array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
  FROM names AS a JOIN names AS b
    ON a.zip = b.zip AND a.contact_id < b.contact_id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT left_id, right_id, zip,
  levenshtein(translate(left_name, coalesce(letters, ''), bytes), translate(right_name, coalesce(letters, ''), bytes))::INTEGER
    AS distance
FROM pairs
WHERE distance <= 2
