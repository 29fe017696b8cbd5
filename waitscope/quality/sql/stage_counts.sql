-- How many raw rows cleaning drops as subtotals, sets aside and keeps.
SELECT
    count(*) AS raw_rows,
    count(*) FILTER (is_subtotal) AS subtotal_rows,
    count(reason) FILTER (NOT is_subtotal) AS invalid_rows,
    (SELECT count(*) FROM $fact_rows) AS clean_rows
FROM $parsed_release
