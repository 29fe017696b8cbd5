-- Whether each authority's gap to the provincial median is widening or narrowing.
WITH gaps AS (
    SELECT health_authority, round(gap_vs_provincial_p50_days * 10)::HUGEINT AS gap,
           fiscal_year_start * 4 + quarter_number AS t
    FROM $regional_wait_times
    WHERE gap_vs_provincial_p50_days IS NOT NULL AND NOT covid_flag AND NOT provisional_flag
)
SELECT
    health_authority,
    count(*) AS quarter_count,
    round(100 * sum(gap) / count(*)) / 1000 AS mean_gap_days,
    round(
        400 * (count(*) * sum(t * abs(gap)) - sum(t) * sum(abs(gap)))
        / nullif(count(*) * sum(t * t) - sum(t) * sum(t), 0)
    ) / 1000 AS slope_days_per_year,
    ['narrowing', 'flat', 'widening'][sign(slope_days_per_year) + 2] AS trend
FROM gaps
GROUP BY health_authority
