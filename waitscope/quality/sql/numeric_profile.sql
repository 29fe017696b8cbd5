-- The count, range, mean, exact median and negatives of each raw measure.
SELECT
    column_name,
    count(number) AS numeric_count, min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value, median(number) AS median_value, count(*) FILTER (number < 0) AS negative_count
FROM unnest(['waiting', 'completed', 'percentile_comp_50th', 'percentile_comp_90th']) AS names (column_name)
LEFT JOIN $measure_cells USING (column_name)
GROUP BY column_name
