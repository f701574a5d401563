-- Each delivery's size and share of missing names against its feed's previous one.
WITH measured AS (
  SELECT delivery_id, deliveries.feed_id, landed_at, count(DISTINCT line_no) AS n,
    count(DISTINCT line_no) FILTER (first_name IS NULL OR last_name IS NULL) AS unnamed
  FROM deliveries LEFT JOIN contact_rows USING (delivery_id)
  GROUP BY ALL
),
paired AS (
  SELECT *, lag(delivery_id) OVER in_turn AS previous_id, lag(n) OVER in_turn AS n_before,
    lag(unnamed) OVER in_turn AS unnamed_before
  FROM measured
  WINDOW in_turn AS (PARTITION BY feed_id ORDER BY landed_at, delivery_id)
)
SELECT delivery_id, feed_id, n AS n_lines, unnamed / nullif(n, 0) AS null_share, previous_id,
  n_before AS previous_lines, unnamed_before / nullif(n_before, 0) AS previous_null_share,
  coalesce(n < n_before / 2 OR n > 2 * n_before, false) AS size_alert,
  coalesce(n > 0 AND n_before > 0 AND 4 * unnamed * n_before > (4 * unnamed_before + n_before) * n, false) AS null_alert
FROM paired
