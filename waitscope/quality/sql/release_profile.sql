-- Every statistic of the raw release, one per row.
WITH shape AS (
    SELECT '*' AS column_name, COLUMNS(* EXCLUDE (first_fiscal_year, last_fiscal_year))::DOUBLE
    FROM $inspect_release
), missing AS (
    SELECT column_name, null_count::DOUBLE AS null_count, null_rate_pct FROM $null_profile
), numbers AS (
    SELECT column_name, COLUMNS(* EXCLUDE (column_name))::DOUBLE FROM $numeric_profile
)
SELECT * FROM shape UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (column_name))))
UNION ALL SELECT * FROM missing UNPIVOT INCLUDE NULLS (value FOR metric IN (null_count, null_rate_pct))
UNION ALL SELECT * FROM numbers UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (column_name))))
UNION ALL SELECT column_name, 'subtotal_rows', row_count FROM $subtotal_label_counts WHERE column_name <> 'any'
UNION ALL
SELECT column_name, 'distinct_count', count(DISTINCT text)
FROM unnest(['fiscal_year', 'quarter', 'health_authority', 'hospital_name', 'procedure_group']) AS names (column_name)
LEFT JOIN $trimmed_cells USING (column_name)
GROUP BY column_name
