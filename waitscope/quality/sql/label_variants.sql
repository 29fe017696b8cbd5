-- Labels that differ only in case or spacing.
SELECT
    column_name, label AS spelling, row_count,
    count(*) OVER variants AS spelling_count,
    first_value(label) OVER (variants ORDER BY row_count DESC, label) AS preferred_spelling
FROM $label_counts
WINDOW variants AS (PARTITION BY column_name, regexp_replace(lower(label), '[\t-\r\x{85}\pZ]+', ' ', 'g'))
QUALIFY spelling_count > 1
