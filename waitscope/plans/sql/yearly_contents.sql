-- The rows, flagged rows and totals that the fact table and each view hold for each year.
WITH contents (object_name, fiscal_year_start, covid, provisional, waiting, completed) AS (
    SELECT 'fact_surgical_waits', fiscal_year_start, covid_flag, provisional_flag, waiting, completed
    FROM $fact_rows
    UNION ALL
    SELECT 'view_covid_recovery', fiscal_year_start, covid_flag, provisional_flag, total_waiting, total_completed
    FROM $backlog_recovery
    UNION ALL
    SELECT 'view_regional_wait_times', fiscal_year_start, covid_flag, provisional_flag, total_waiting, total_completed
    FROM $regional_wait_times
    UNION ALL
    SELECT 'view_procedure_volume_trends', fiscal_year_start, covid_flag = 1, provisional_flag = 1,
           annual_waiting, annual_completed
    FROM $procedure_volume_trends
    UNION ALL
    SELECT 'view_benchmark_compliance', fiscal_year_start, covid_flag, provisional_flag, total_waiting, total_completed
    FROM $benchmark_compliance
    UNION ALL
    SELECT 'view_hospital_outliers', fiscal_year_start, covid_flag, provisional_flag, total_waiting, total_completed
    FROM $hospital_outliers
)
SELECT
    object_name, fiscal_year_start, count(*) AS row_count,
    count(*) FILTER (covid) AS covid_rows, count(*) FILTER (provisional) AS provisional_rows,
    sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed
FROM contents
GROUP BY ALL
