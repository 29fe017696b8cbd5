-- The flagged hospitals whose wait lists are large enough to matter.
SELECT
    fiscal_year, quarter, health_authority, hospital_name, procedure_group, total_waiting,
    hospital_p50, provincial_avg_p50, reporting_hospital_count, z_score_p50, outlier_direction
FROM $hospital_outliers
WHERE outlier_flag AND total_waiting > 20
