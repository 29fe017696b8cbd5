-- Hospitals that stay high outliers for a year or more.
WITH high AS (
    SELECT health_authority, hospital_name, procedure_group, period_sort_key,
           fiscal_year_start * 4 + quarter_number AS t, max(z_score_p50) AS z
    FROM $hospital_outliers
    WHERE outlier_direction = 'high' AND health_authority IS NOT NULL AND hospital_name IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT *, if(lag(t) OVER series = t - 1, NULL, period_sort_key) AS run_start
    FROM high
    WINDOW series AS (PARTITION BY health_authority, hospital_name, procedure_group ORDER BY t)
), runs AS (
    SELECT *, max(run_start) OVER series AS first_period
    FROM starts
    WINDOW series AS (PARTITION BY health_authority, hospital_name, procedure_group ORDER BY t)
)
SELECT health_authority, hospital_name, procedure_group, first_period,
       max(period_sort_key) AS last_period, count(*)::INTEGER AS quarter_count, max(z) AS max_z_score
FROM runs
GROUP BY ALL
HAVING count(*) >= 4
