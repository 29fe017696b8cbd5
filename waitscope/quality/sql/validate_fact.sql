-- The post-load checks on the fact table.
WITH fact AS (
    SELECT *, [fiscal_year, quarter, health_authority, hospital_name, procedure_group] AS labels
    FROM $fact_rows
), checks (check_name, observed, expected) AS (
    SELECT 'row_count', count(*), count(*) FROM fact
    UNION ALL SELECT 'subtotal_rows', count(*), 0 FROM fact WHERE is_subtotal
    UNION ALL SELECT 'duplicate_keys', count(*), 0 FROM $duplicate_keys
    UNION ALL SELECT 'missing_labels', count(*), 0 FROM fact WHERE len([x FOR x IN labels IF x <> '']) < 5
    UNION ALL SELECT 'negative_values', count(*), 0 FROM fact
              WHERE waiting < 0 OR completed < 0 OR p50_tenths < 0 OR p90_tenths < 0
    UNION ALL SELECT 'unaligned_percentiles', count(*), 0 FROM fact
              WHERE (p50_tenths IS NULL) <> (p90_tenths IS NULL)
    UNION ALL SELECT 'fiscal_years', count(DISTINCT fiscal_year), 16 FROM fact
    UNION ALL SELECT 'anomalous_rows', count(*), 54 FROM $anomalous_rows
)
SELECT *, if(observed = expected, 'PASS', if(check_name = 'anomalous_rows', 'WARN', 'FAIL')) AS status
FROM checks
