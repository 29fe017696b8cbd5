-- Backlog and surgeries per 100,000 residents, by authority and year.
WITH years AS (
    SELECT
        health_authority, fiscal_year_start,
        sum(completed)::BIGINT AS total_completed,
        sum(waiting) / count(DISTINCT quarter) FILTER (waiting IS NOT NULL) AS mean_waiting
    FROM $fact_rows
    WHERE health_authority IS NOT NULL
    GROUP BY ALL
), people AS (
    SELECT health_authority, fiscal_year_start, sum(residents)::BIGINT AS residents
    FROM area_population GROUP BY ALL
)
SELECT
    *,
    if(residents > 0, 1e5 * total_completed / residents, NULL) AS completed_per_100k,
    if(residents > 0, 1e5 * mean_waiting / residents, NULL) AS waiting_per_100k
FROM years LEFT JOIN people USING (health_authority, fiscal_year_start)
