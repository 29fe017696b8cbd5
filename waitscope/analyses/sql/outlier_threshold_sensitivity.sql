-- How many small and large lists are flagged at 1.5, 2 and 3 standard deviations.
SELECT
    fiscal_year_start,
    CASE WHEN total_waiting > 20 THEN 'large' WHEN total_waiting <= 20 THEN 'small' ELSE 'unknown' END
        AS volume_band,
    z_limit,
    count(*) AS scored_rows,
    count(*) FILTER (z_score_p50 > z_limit) AS high_count,
    count(*) FILTER (z_score_p50 < -z_limit) AS low_count,
    100 * count(*) FILTER (abs(z_score_p50) > z_limit) / count(*) AS flagged_pct
FROM (SELECT *, unnest([1.5, 2, 3]::DOUBLE[]) AS z_limit FROM $hospital_outliers)
WHERE z_score_p50 IS NOT NULL
GROUP BY ALL
