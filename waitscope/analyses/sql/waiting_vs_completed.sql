-- Patients waiting against surgeries completed, by authority and by year.
SELECT
    dimension, label,
    sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed,
    total_waiting - total_completed AS total_gap,
    avg(waiting) AS mean_waiting, avg(completed) AS mean_completed,
    mean_waiting - mean_completed AS mean_gap
FROM $fact_rows UNPIVOT INCLUDE NULLS (label FOR dimension IN (health_authority, fiscal_year))
GROUP BY dimension, label
