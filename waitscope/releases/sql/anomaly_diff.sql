-- Anomalous rows that are new, gone or altered since the prior release.
WITH new_keys AS (
    SELECT struct_pack(fiscal_year, quarter, health_authority, hospital_name, procedure_group) AS key,
           count(*) AS n, sum(completed)::BIGINT AS new_completed
    FROM $fact_rows WHERE anomalous_percentile GROUP BY ALL
), old_keys AS (
    SELECT struct_pack(fiscal_year, quarter, health_authority, hospital_name, procedure_group) AS key,
           count(*) AS n, sum(completed)::BIGINT AS prior_completed
    FROM $prior_fact_rows WHERE anomalous_percentile GROUP BY ALL
)
SELECT
    unnest(key),
    CASE WHEN old_keys.n IS NULL THEN 'new' WHEN new_keys.n IS NULL THEN 'gone' ELSE 'altered' END AS change,
    coalesce(old_keys.n, 0) AS prior_rows, coalesce(new_keys.n, 0) AS new_rows, prior_completed, new_completed
FROM old_keys FULL JOIN new_keys USING (key)
WHERE prior_rows <> new_rows OR prior_completed <> new_completed
