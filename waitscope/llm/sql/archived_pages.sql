-- Each page's payload size, and the later page with the same payload that it revisits, if any.
WITH originals AS (
    SELECT *, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original FROM pages
)
SELECT
    page_id, strlen(coalesce(html, '')) AS payload_bytes,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM originals
