-- Rows per feed that are left after each not-empty rule.
SELECT feed_id, count(*) AS n_rows, count(first_name) AS n_after_first_name,
  count(*) FILTER (first_name IS NOT NULL AND last_name IS NOT NULL) AS n_after_last_name,
  count(*) FILTER (first_name IS NOT NULL AND last_name IS NOT NULL
    AND (regexp_full_match(first_name, ' *') OR regexp_full_match(last_name, ' *'))) AS n_blank_kept
FROM contact_rows
GROUP BY feed_id
