-- The texts in the measure columns that cleaning turns into nulls.
SELECT
    column_name, text AS token, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM $measure_cells
GROUP BY column_name, text
QUALIFY count(number) = 0
