-- One row per person, or one for a company without people; empty text reads back as null.
WITH flat AS (
  SELECT *, unnest(CASE WHEN len(people) > 0 THEN range(1, len(people) + 1) ELSE [NULL] END) AS person_no
  FROM company_records
)
SELECT record_id, person_no::INTEGER AS person_no,
  nullif(people[person_no].first_name, '') AS first_name, nullif(people[person_no].last_name, '') AS last_name,
  nullif(company_name, '') AS company_name, nullif(office.address, '') AS address, nullif(office.city, '') AS city,
  nullif(office.zip, '') AS zip, nullif(list_aggregate(tags, 'string_agg', '|'), '') AS tags,
  nullif(people[person_no].first_name || people[person_no].last_name, '') AS FULLNAME
FROM flat
