-- Each document's log10 probability by add-one unigram counts of the training documents.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lower_words, ' ')) AS token
    FROM $document_words JOIN (SELECT doc_id, checksum % 7 = 2 AS held_out FROM $id_checksums) USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
