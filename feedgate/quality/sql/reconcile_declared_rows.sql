-- Lines that arrived against the declared count.
WITH arrived AS (
  SELECT delivery_id, count(DISTINCT line_no) AS lines, count(*) AS with_repeats FROM contact_rows GROUP BY delivery_id
)
SELECT delivery_id, declared_rows, coalesce(lines, 0) AS n_lines, coalesce(with_repeats - lines, 0) AS n_repeats,
  n_lines - declared_rows AS difference,
  CASE WHEN file_name IS NULL THEN 'unlisted' WHEN declared_rows IS NULL THEN 'undeclared'
    WHEN difference < 0 THEN 'short' WHEN difference > 0 THEN 'over' ELSE 'match' END AS status
FROM deliveries FULL JOIN arrived USING (delivery_id)
