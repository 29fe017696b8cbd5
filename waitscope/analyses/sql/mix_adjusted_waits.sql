-- Each authority's median wait against the wait expected from its mix of procedures.
WITH benchmarked AS (
    SELECT *, sum(percentile_comp_50th * completed) OVER cell / sum(completed) OVER cell AS benchmark
    FROM $reportable_rows
    WHERE completed > 0
    WINDOW cell AS (PARTITION BY procedure_group, period_sort_key)
)
SELECT
    health_authority, fiscal_year_start,
    sum(completed)::BIGINT AS total_completed,
    sum(percentile_comp_50th * completed) / total_completed AS observed_p50,
    sum(benchmark * completed) / total_completed AS expected_p50,
    observed_p50 / nullif(expected_p50, 0) AS wait_ratio
FROM benchmarked
GROUP BY health_authority, fiscal_year_start
