-- Each hospital's median wait scored against its peers.
WITH hospitals AS (
    SELECT
        hospital_name, health_authority, procedure_group, fiscal_year, fiscal_year_start, quarter,
        quarter_number, period_sort_key, covid_flag, provisional_flag,
        sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed,
        round(sum(p50_tenths * completed) / nullif(total_completed, 0))::HUGEINT AS x,
        round(sum(p90_tenths * completed) / nullif(total_completed, 0))::HUGEINT AS y
    FROM $reportable_rows
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        nullif(count(x) OVER peers, 0) AS n,
        sum(x) OVER peers AS s,
        n * sum(x * x) OVER peers - s * s AS spread,
        sum(y) OVER peers / nullif(count(y) OVER peers, 0) AS mean_y
    FROM hospitals
    WINDOW peers AS (PARTITION BY procedure_group, period_sort_key)
)
SELECT
    * EXCLUDE (x, y, n, s, spread, mean_y),
    x / 10 AS hospital_p50, y / 10 AS hospital_p90,
    round(s / n) / 10 AS provincial_avg_p50,
    round(sqrt(spread / nullif(n * (n - 1), 0))) / 10 AS provincial_std_p50,
    round(mean_y) / 10 AS provincial_avg_p90,
    n AS reporting_hospital_count,
    -- Adding 0.0 clears the sign of a negative value that rounds to zero.
    round(1000 * (n * x - s) / nullif(s, 0)) / 10 + 0.0 AS deviation_from_avg_pct,
    sign(n * x - s) * round(sqrt(10000 * (n * x - s) * (n * x - s) * (n - 1) / nullif(n * spread, 0))) / 100
        + 0.0 AS z_score_p50,
    abs(z_score_p50) > 2 AS outlier_flag,
    CASE WHEN z_score_p50 > 2 THEN 'high' WHEN z_score_p50 < -2 THEN 'low'
         WHEN z_score_p50 IS NOT NULL THEN 'within_range' END AS outlier_direction
FROM compared
