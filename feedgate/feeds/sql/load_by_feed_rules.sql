-- Each delivery under its own feed's rules, followed row by row.
WITH rules AS (
  SELECT * FROM check_rules
  WHERE column_name IN ('first_name', 'last_name', 'company_name', 'address', 'city', 'state', 'zip', 'phone', 'email')
    AND (kind = 'not_empty' OR (kind = 'forbid' AND TRY(regexp_matches('', pattern)) IS NOT NULL))
),
lines AS MATERIALIZED (
  SELECT contact_rows.*, rule_set, row_number() OVER () AS row_no FROM contact_rows LEFT JOIN feed_specs USING (feed_id)
),
cells AS (
  FROM lines UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (first_name, last_name, company_name, address, city, state, zip, phone, email))
),
failures AS (
  SELECT row_no, rule_set, min(rule_id) FILTER (kind = 'not_empty' AND value IS NULL) AS dropped_by,
    min(rule_id) FILTER (kind = 'forbid' AND TRY(regexp_matches(value, pattern))) AS matched_by
  FROM cells JOIN rules USING (rule_set, column_name)
  GROUP BY ALL
),
counted AS (
  SELECT feed_id, delivery_id, rule_set, count(*) AS n_rows, count(*) - count(dropped_by) AS n_kept,
    max(dropped_by) AS last_drop, min(matched_by) FILTER (dropped_by IS NULL OR matched_by < dropped_by) AS first_match
  FROM lines LEFT JOIN failures USING (row_no, rule_set)
  GROUP BY ALL
),
judged AS (
  SELECT *, least(first_match, (
    SELECT min(rule_id) FROM rules
    WHERE rules.rule_set = counted.rule_set AND kind = 'not_empty' AND policy = 'stop' AND n_kept = 0
      AND rule_id >= last_drop)) AS failed_rule_id
  FROM counted
)
SELECT feed_id, delivery_id, n_rows, CASE WHEN failed_rule_id IS NULL THEN 'loaded' ELSE 'stopped' END AS outcome,
  failed_rule_id, CASE WHEN failed_rule_id IS NULL THEN n_kept ELSE 0 END AS n_written
FROM judged
