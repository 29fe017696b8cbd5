-- Each document's words as written, and with A to Z in lower case.
SELECT
    doc_id, coalesce(text, '') AS whole_text,
    regexp_extract_all(whole_text, '[^\x20\x09-\x0D]+') AS words,
    regexp_extract_all(
        translate(whole_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS lower_words
FROM documents
