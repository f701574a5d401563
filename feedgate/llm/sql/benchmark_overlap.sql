WITH items AS (
  SELECT item_id::VARCHAR AS item,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM benchmark
), docs AS (
  SELECT doc_id,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), windows AS (
  SELECT item, least(len(words), 10) AS width,
    unnest([array_to_string(words[place:place + 9], ' ') FOR place IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
  FROM items WHERE len(words) > 0
), passages AS (
  SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
    unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)]) AS passage
  FROM docs, (SELECT DISTINCT width FROM windows)
), hit_words AS (
  SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM passages JOIN windows USING (width, passage)
), hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS listed
  FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
