-- Hospitals judged by interquartile range and percentile rank.
WITH ranked AS (
    SELECT
        *,
        round(hospital_p50 * 10) AS x,
        quantile_cont(x, 0.25) OVER peers AS low,
        quantile_cont(x, 0.75) OVER peers AS high,
        percent_rank() OVER (peers ORDER BY x) AS percentile_rank
    FROM $hospital_outliers
    WHERE hospital_p50 IS NOT NULL
    WINDOW peers AS (PARTITION BY procedure_group, period_sort_key)
)
SELECT
    fiscal_year, quarter, health_authority, hospital_name, procedure_group, hospital_p50,
    reporting_hospital_count AS peer_count,
    low / 10 AS lower_quartile, high / 10 AS upper_quartile, percentile_rank,
    CASE WHEN x > high + 1.5 * (high - low) THEN 'high'
         WHEN x < low - 1.5 * (high - low) THEN 'low'
         ELSE 'within_range' END AS outlier_direction
FROM ranked
