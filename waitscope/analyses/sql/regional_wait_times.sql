-- Each authority's weighted waits against the province, per quarter.
WITH reportable AS $reportable_rows, province AS (
    SELECT
        period_sort_key,
        round(sum(p50_tenths * completed) / nullif(sum(completed), 0)) AS all50,
        round(sum(p90_tenths * completed) / nullif(sum(completed), 0)) AS all90
    FROM reportable GROUP BY ALL
), regions AS (
    SELECT
        health_authority, fiscal_year, fiscal_year_start, quarter, quarter_number, period_sort_key,
        covid_flag, provisional_flag,
        sum(completed)::BIGINT AS total_completed, sum(waiting)::BIGINT AS total_waiting,
        round(sum(p50_tenths * completed) / nullif(total_completed, 0)) AS own50,
        round(sum(p90_tenths * completed) / nullif(total_completed, 0)) AS own90
    FROM reportable GROUP BY ALL
)
SELECT
    regions.* EXCLUDE (own50, own90),
    own50 / 10 AS weighted_avg_p50, own90 / 10 AS weighted_avg_p90,
    round(own50 / 7) / 10 AS weighted_avg_p50_weeks, round(own90 / 7) / 10 AS weighted_avg_p90_weeks,
    all50 / 10 AS provincial_p50, all90 / 10 AS provincial_p90,
    round(all50 / 7) / 10 AS provincial_p50_weeks, round(all90 / 7) / 10 AS provincial_p90_weeks,
    (own50 - all50) / 10 AS gap_vs_provincial_p50_days, (own90 - all90) / 10 AS gap_vs_provincial_p90_days
FROM regions JOIN province USING (period_sort_key)
