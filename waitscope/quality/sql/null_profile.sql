-- The nulls and blanks in each raw column.
WITH names AS (
    SELECT column_name FROM (DESCRIBE wait_release)
), cells AS (
    SELECT *, 1 AS cell FROM (SELECT * EXCLUDE (raw) FROM $trimmed_release)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(cell) AS row_count, count(cell) - count(text) AS null_count, count(*) FILTER (text = '') AS blank_count,
    round(10000 * null_count / nullif(row_count, 0)) / 100 AS null_rate_pct
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
