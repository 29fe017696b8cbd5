-- The shape, missing percentiles, anomalies, idle rows and years of the raw release.
SELECT
    count(*) AS row_count,
    9 AS column_count,
    count(*) FILTER (p50 IS NULL AND p90 IS NULL) AS both_null,
    count(p90) FILTER (p50 IS NULL) AS only_p50_null,
    count(p50) FILTER (p90 IS NULL) AS only_p90_null,
    count(p50) FILTER (p90 IS NOT NULL) AS neither_null,
    count(*) FILTER (p50 IS NULL AND completed > 0) AS anomalous_rows,
    count(*) FILTER (waiting = 0 AND completed = 0) AS zero_activity_rows,
    count(DISTINCT year) AS fiscal_year_count, min(year) AS first_fiscal_year, max(year) AS last_fiscal_year
FROM (SELECT *, if(reason = 'bad_year', NULL, fiscal_year) AS year FROM $parsed_release)
