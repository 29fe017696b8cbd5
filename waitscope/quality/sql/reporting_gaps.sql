-- Runs of quarters missing inside a hospital's series for a procedure.
SELECT
    health_authority, hospital_name, procedure_group,
    period_sort_key AS last_period_before,
    lead(period_sort_key) OVER series AS first_period_after,
    lead(quarter_index) OVER series - quarter_index - 1 AS missing_quarters
FROM $fact_rows
WHERE health_authority IS NOT NULL AND hospital_name IS NOT NULL AND procedure_group IS NOT NULL
WINDOW series AS (PARTITION BY health_authority, hospital_name, procedure_group ORDER BY period_sort_key)
QUALIFY missing_quarters > 0
