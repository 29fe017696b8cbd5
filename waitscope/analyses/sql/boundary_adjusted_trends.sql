-- Each authority's quarters as reported, and with every hospital where it last belonged.
WITH fact AS (
    SELECT
        *, health_authority <> '' AND hospital_name <> '' AS placed,
        if(procedure_group <> 'All Other Procedures' AND NOT percentile_suppressed, completed, NULL) AS weight
    FROM $fact_rows
), homes AS (
    SELECT hospital_name, arg_max(health_authority, period_sort_key) AS home
    FROM fact WHERE placed GROUP BY hospital_name
    HAVING count(DISTINCT (period_sort_key, health_authority)) = count(DISTINCT period_sort_key)
), assigned AS (
    SELECT *, if(placed AND home IS NOT NULL, home, health_authority) AS today
    FROM fact LEFT JOIN homes USING (hospital_name)
), sides AS (
    SELECT health_authority AS authority, false AS restated, * FROM assigned
    UNION ALL SELECT today, true, * FROM assigned
)
SELECT
    authority AS health_authority, period_sort_key,
    sum(waiting) FILTER (NOT restated)::BIGINT AS reported_waiting,
    sum(waiting) FILTER (restated)::BIGINT AS restated_waiting,
    sum(completed) FILTER (NOT restated)::BIGINT AS reported_completed,
    sum(completed) FILTER (restated)::BIGINT AS restated_completed,
    round(sum(p50_tenths * weight) FILTER (NOT restated) / nullif(sum(weight) FILTER (NOT restated), 0)) / 10
        AS reported_p50,
    round(sum(p50_tenths * weight) FILTER (restated) / nullif(sum(weight) FILTER (restated), 0)) / 10
        AS restated_p50,
    count(DISTINCT hospital_name) FILTER (restated AND today <> sides.health_authority) AS hospitals_in,
    count(DISTINCT hospital_name) FILTER (NOT restated AND today <> sides.health_authority) AS hospitals_out
FROM sides
GROUP BY authority, period_sort_key
