-- The lowest contact that each contact can reach through shared keys.
WITH RECURSIVE keys AS (
  SELECT contact_id, 'email ' || lower(trim(email, ' ')) AS key FROM contacts WHERE contains(email, '@')
  UNION ALL
  SELECT contact_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM contacts WHERE length(key) = 16
),
links AS (SELECT DISTINCT a.contact_id, b.contact_id AS other FROM keys AS a JOIN keys AS b USING (key)),
reaches (contact_id, other) AS (
  SELECT contact_id, contact_id FROM contacts
  UNION
  SELECT reaches.contact_id, links.other FROM reaches JOIN links ON reaches.other = links.contact_id
)
SELECT contact_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reaches
GROUP BY contact_id
