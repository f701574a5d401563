-- Each opening line with the lines that follow it up to the next.
WITH lines AS (
  SELECT log_id, line_no, regexp_replace(line, '^TimeStamp, Log_level, Log_Message', '') AS text,
    regexp_extract(text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [A-Z]{3}(, INFO, |, ERROR, | INFO | ERROR )') AS opening
  FROM audit_lines
  WHERE text <> ''
),
placed AS (
  SELECT *, max(line_no) FILTER (opening <> '') OVER (PARTITION BY log_id ORDER BY line_no) AS opened_at FROM lines
),
records AS (
  SELECT log_id, opened_at, max(opening) AS head,
    string_agg(text[length(opening) + 1:], chr(10) ORDER BY line_no) AS log_message
  FROM placed
  WHERE opened_at IS NOT NULL
  GROUP BY log_id, opened_at
)
SELECT log_id, opened_at AS line_no,
  CASE WHEN head >= '0001' THEN try_strptime(head[:19], '%Y-%m-%d %H:%M:%S') - INTERVAL 330 MINUTE END AS logged_at,
  trim(head[24:], ', ') AS log_level, log_message
FROM records
