-- Errors by their masked first line.
SELECT regexp_replace(regexp_replace(split_part(log_message, chr(10), 1), '''[^'']*''', '*', 'g'), '[0-9]+', 'N', 'g')
    AS signature,
  count(*) AS n_errors, count(DISTINCT feed_id) AS n_feeds, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT DISTINCT * FROM audit_records)
WHERE log_level = 'ERROR'
GROUP BY signature
