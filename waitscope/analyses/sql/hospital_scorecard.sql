-- One line per hospital and year for its managers.
WITH years AS (
    SELECT
        health_authority, hospital_name, fiscal_year_start,
        sum(completed)::BIGINT AS total_completed,
        sum(waiting) FILTER (quarter = 'Q4')::BIGINT AS year_end_waiting
    FROM $fact_rows
    WHERE health_authority IS NOT NULL AND hospital_name IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT
        health_authority, hospital_name, fiscal_year_start,
        round(sum(p50_tenths * completed) / nullif(sum(completed), 0)) / 10 AS weighted_avg_p50,
        round(sum(p90_tenths * completed) / nullif(sum(completed), 0)) / 10 AS weighted_avg_p90
    FROM $reportable_rows
    GROUP BY ALL
), flags AS (
    SELECT
        health_authority, hospital_name, fiscal_year_start,
        count(*) FILTER (hospital_p50 > 182 OR hospital_p90 > 364) AS breaches,
        count(*) FILTER (outlier_direction = 'high') AS highs,
        count(*) FILTER (outlier_direction = 'low') AS lows
    FROM $hospital_outliers
    GROUP BY ALL
)
SELECT
    * EXCLUDE (breaches, highs, lows),
    weighted_avg_p90 / nullif(weighted_avg_p50, 0) AS tail_ratio,
    coalesce(breaches, 0) AS breach_count, coalesce(highs, 0) AS high_count, coalesce(lows, 0) AS low_count,
    CASE WHEN weighted_avg_p50 IS NOT NULL THEN rank() OVER (
        PARTITION BY health_authority, fiscal_year_start ORDER BY weighted_avg_p50 NULLS LAST
    )::INTEGER END AS rank_in_authority
FROM years NATURAL LEFT JOIN waits NATURAL LEFT JOIN flags
