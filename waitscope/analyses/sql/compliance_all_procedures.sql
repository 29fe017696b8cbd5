-- Every named procedure against the wait targets, per authority and quarter.
WITH means AS (
    SELECT
        procedure_group, health_authority, fiscal_year, fiscal_year_start, quarter, quarter_number,
        period_sort_key, covid_flag, provisional_flag,
        sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed,
        round(sum(p50_tenths * completed) / nullif(total_completed, 0)) / 10 AS weighted_avg_p50,
        round(sum(p90_tenths * completed) / nullif(total_completed, 0)) / 10 AS weighted_avg_p90
    FROM $reportable_rows
    GROUP BY ALL
)
SELECT
    *, 182 AS p50_threshold_days, 364 AS p90_threshold_days,
    weighted_avg_p50 <= p50_threshold_days AS p50_compliant,
    weighted_avg_p90 <= p90_threshold_days AS p90_compliant,
    CASE WHEN p50_compliant IS NOT NULL AND p90_compliant IS NOT NULL
         THEN p50_compliant AND p90_compliant END AS fully_compliant
FROM means
