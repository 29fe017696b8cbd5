-- Vanished and new hospitals that share their published history.
WITH old_rows AS $prior_fact_rows, new_rows AS $fact_rows, vanished AS (
    SELECT *, count(*) OVER (PARTITION BY health_authority, old_name) AS old_entries
    FROM (
        SELECT DISTINCT health_authority, hospital_name AS old_name,
               period_sort_key, procedure_group, waiting, completed, p50_tenths
        FROM old_rows ANTI JOIN new_rows USING (health_authority, hospital_name)
    )
    WHERE COLUMNS(*) IS NOT NULL
), opened AS (
    SELECT DISTINCT health_authority, hospital_name AS new_name,
           period_sort_key, procedure_group, waiting, completed, p50_tenths
    FROM new_rows ANTI JOIN old_rows USING (health_authority, hospital_name)
    WHERE hospital_name IS NOT NULL
)
SELECT health_authority, old_name, new_name, count(*) AS shared_entries, old_entries
FROM vanished NATURAL JOIN opened
GROUP BY health_authority, old_name, new_name, old_entries
HAVING shared_entries >= 5 AND 2 * shared_entries >= old_entries
