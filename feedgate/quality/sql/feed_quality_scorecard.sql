-- Dropped, violating and clean lines per feed and day, per feed, and overall.
WITH lines AS (
  SELECT DISTINCT delivery_id, line_no, feed_id, received_at::DATE AS day,
    CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'dropped'
      WHEN coalesce(contains(company_name, '@') OR contains(city, '@') OR contains(address, '@'), false) THEN 'violating'
      ELSE 'clean' END AS class
  FROM contact_rows
)
SELECT CASE WHEN feed_id IS NULL THEN 'all' WHEN day IS NULL THEN 'feed' ELSE 'feed_day' END AS level, feed_id, day,
  count(*) AS n_lines, count(*) FILTER (class = 'dropped') AS n_dropped,
  count(*) FILTER (class = 'violating') AS n_violating, count(DISTINCT delivery_id) AS n_deliveries,
  count(*) FILTER (class = 'clean') / count(*) AS clean_share
FROM lines
GROUP BY ROLLUP (feed_id, day)
HAVING count(*) > 0
