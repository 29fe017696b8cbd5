-- The time, size and SHA-256 of every uploaded file, with exact copies marked.
WITH files AS (
    SELECT 'xlsx' AS file_kind, workbook_id AS file_id, file_name, modified_at, content
    FROM release_workbooks
    UNION ALL
    SELECT 'csv', csv_id, file_name, modified_at, encode(content) FROM release_csvs
)
SELECT
    file_kind, file_id, file_name, modified_at,
    octet_length(content) AS size_bytes,
    sha256(content) AS sha256,
    nullif(
        first_value(file_id) OVER (PARTITION BY file_kind, content ORDER BY modified_at, file_id),
        file_id
    ) AS copy_of
FROM files
