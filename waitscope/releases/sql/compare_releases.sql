-- The four run-to-run metrics of both releases, against their expected ranges.
WITH both_releases AS (
    SELECT *, false AS is_new FROM $prior_fact_rows UNION ALL SELECT *, true FROM $fact_rows
), marked AS (
    SELECT *, period_sort_key = max(period_sort_key) OVER (PARTITION BY is_new) AS is_latest
    FROM both_releases
), metrics AS (
    SELECT * FROM (
        SELECT
            is_new,
            count(quarter)::DOUBLE AS total_rows,
            100 * avg(percentile_suppressed::INTEGER) AS p50_null_pct,
            count(*) FILTER (anomalous_percentile)::DOUBLE AS anomalous_rows,
            sum(waiting) FILTER (is_latest)::DOUBLE AS latest_quarter_waiting
        FROM unnest([false, true]) AS sides (is_new) LEFT JOIN marked USING (is_new)
        GROUP BY is_new
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE is_new)))
), added AS (
    SELECT period_sort_key FROM both_releases GROUP BY ALL HAVING bool_and(is_new)
)
SELECT
    metric,
    max(value) FILTER (NOT is_new) AS prior_value,
    max(value) FILTER (is_new) AS new_value,
    new_value - prior_value AS delta,
    CASE metric
        WHEN 'total_rows'
        THEN delta BETWEEN (SELECT 2000 * count(*) FROM added) AND (SELECT 4000 * count(*) FROM added)
        WHEN 'p50_null_pct' THEN abs(delta) <= 2
        WHEN 'anomalous_rows' THEN delta = 0
    END AS as_expected
FROM metrics
GROUP BY metric
