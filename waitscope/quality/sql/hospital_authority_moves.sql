-- Hospitals that moved to another authority.
WITH kept AS (
    SELECT hospital_name, period_sort_key, any_value(health_authority) AS authority
    FROM $fact_rows
    WHERE health_authority <> '' AND hospital_name <> ''
    GROUP BY ALL
    HAVING count(DISTINCT health_authority) = 1
)
SELECT
    hospital_name,
    authority AS from_authority, lead(authority) OVER history AS to_authority,
    period_sort_key AS last_period_before, lead(period_sort_key) OVER history AS first_period_after
FROM kept
WINDOW history AS (PARTITION BY hospital_name ORDER BY period_sort_key)
QUALIFY from_authority <> to_authority
