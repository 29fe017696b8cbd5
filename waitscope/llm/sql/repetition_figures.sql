-- Each document's size, repeated lines and words in repeated five-word windows.
WITH texts AS (
    SELECT *, [line FOR line IN string_split(whole_text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM $document_words
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER five AS words FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), covered AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (SELECT * FROM windows WHERE len(words) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, length(regexp_replace(whole_text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole_text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
