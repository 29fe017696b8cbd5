-- True regional wait percentiles, and the error of the weighted-mean shortcut.
WITH cases AS (
    SELECT *, if(count(*) OVER cell >= 5, quantile_disc(wait_days, [0.5, 0.9]) OVER cell, NULL) AS shown
    FROM $finished_cases
    WINDOW cell AS (PARTITION BY health_authority, hospital_name, procedure_group, closed_period)
)
SELECT
    health_authority, closed_period AS period_sort_key, count(*) AS case_count,
    quantile_disc(wait_days, 0.5) AS true_p50, quantile_disc(wait_days, 0.9) AS true_p90,
    count(shown) AS reported_cases, avg(shown[1]) AS weighted_p50, avg(shown[2]) AS weighted_p90,
    weighted_p50 / nullif(true_p50, 0) AS p50_ratio
FROM cases
GROUP BY health_authority, closed_period
