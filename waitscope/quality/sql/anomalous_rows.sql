-- Rows that report completed surgeries but no median wait.
SELECT fiscal_year, quarter, health_authority, hospital_name, procedure_group, completed, percentile_comp_50th
FROM $fact_rows
WHERE completed > 0 AND percentile_comp_50th IS NULL
