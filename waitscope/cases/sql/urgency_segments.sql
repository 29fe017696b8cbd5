-- Each hospital's waits split by urgency.
WITH cases AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY health_authority, hospital_name, procedure_group, closed_year) AS all_cases,
        if(count(*) OVER kind >= 5, quantile_disc(wait_days, 0.5) OVER kind, NULL) AS provincial
    FROM $finished_cases
    WINDOW kind AS (PARTITION BY procedure_group, closed_year, urgency)
)
SELECT
    health_authority, hospital_name, procedure_group, closed_year AS fiscal_year_start, urgency,
    count(*) AS case_count, count(*) / any_value(all_cases) AS urgency_share,
    if(count(*) >= 5, quantile_disc(wait_days, 0.5), NULL) AS p50_days,
    if(count(*) >= 5, quantile_disc(wait_days, 0.9), NULL) AS p90_days,
    any_value(provincial) AS provincial_p50_days
FROM cases
GROUP BY ALL
