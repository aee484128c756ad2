-- Every document once, all columns unchanged.
SELECT doc_id, text, lang, source, n_chars FROM documents
