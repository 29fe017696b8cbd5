-- The size and totals of the fact table and each view.
WITH objects (object_name, column_count) AS (
    VALUES ('fact_surgical_waits', 16), ('view_covid_recovery', 13), ('view_regional_wait_times', 20),
           ('view_procedure_volume_trends', 12), ('view_benchmark_compliance', 18),
           ('view_hospital_outliers', 22)
), contents (name, waiting, completed) AS (
    SELECT 'fact_surgical_waits', waiting, completed FROM $fact_rows
    UNION ALL SELECT 'view_covid_recovery', total_waiting, total_completed FROM $backlog_recovery
    UNION ALL SELECT 'view_regional_wait_times', total_waiting, total_completed FROM $regional_wait_times
    UNION ALL SELECT 'view_procedure_volume_trends', annual_waiting, annual_completed FROM $procedure_volume_trends
    UNION ALL SELECT 'view_benchmark_compliance', total_waiting, total_completed FROM $benchmark_compliance
    UNION ALL SELECT 'view_hospital_outliers', total_waiting, total_completed FROM $hospital_outliers
)
SELECT object_name, count(name) AS row_count, column_count,
       sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed
FROM objects LEFT JOIN contents ON name = object_name
GROUP BY ALL
