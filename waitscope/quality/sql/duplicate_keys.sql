-- Keys that occur more than once, as exact repeats or as conflicts.
SELECT
    fiscal_year, quarter, health_authority, hospital_name, procedure_group,
    count(*) AS row_count,
    count(DISTINCT [waiting, completed, p50_tenths, p90_tenths]) AS version_count,
    version_count > 1 AS conflicting,
    min(waiting) AS min_waiting, max(waiting) AS max_waiting
FROM $fact_rows
GROUP BY fiscal_year, quarter, health_authority, hospital_name, procedure_group
HAVING count(*) > 1
