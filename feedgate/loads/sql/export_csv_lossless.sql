-- The export changes nothing.
SELECT doc_id, text, lang, source, n_chars FROM documents
