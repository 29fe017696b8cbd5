-- The number of distinct values in each label column, with the first ten.
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY text)::INTEGER AS sample_rank,
    text AS sample_value, count(*) AS row_count,
    count(*) OVER (PARTITION BY column_name) AS distinct_count
FROM $trimmed_cells
WHERE column_name IN ('fiscal_year', 'quarter', 'health_authority', 'hospital_name', 'procedure_group')
GROUP BY column_name, text
QUALIFY sample_rank <= 10
