-- Where percentiles are suppressed, by year, authority and procedure.
SELECT
    dimension, label,
    count(*) AS row_count,
    count(*) FILTER (percentile_suppressed) AS suppressed_rows,
    count(*) FILTER (anomalous_percentile) AS anomalous_rows,
    100 * suppressed_rows / row_count AS suppressed_pct,
    100 * anomalous_rows / row_count AS anomalous_pct,
    median(completed) FILTER (percentile_suppressed) AS median_completed_suppressed,
    min(completed) FILTER (NOT percentile_suppressed) AS min_completed_reported
FROM (SELECT *, NULL::VARCHAR AS overall FROM $fact_rows)
UNPIVOT INCLUDE NULLS (label FOR dimension IN (fiscal_year, health_authority, procedure_group, overall))
GROUP BY dimension, label
