-- The authorities furthest above the provincial median in 2023/24.
SELECT
    health_authority, fiscal_year, quarter, weighted_avg_p50, gap_vs_provincial_p50_days,
    CASE WHEN gap_vs_provincial_p50_days IS NOT NULL
         THEN rank() OVER (ORDER BY gap_vs_provincial_p50_days DESC NULLS LAST)::INTEGER END AS gap_rank
FROM $regional_wait_times
WHERE fiscal_year = '2023/24'
