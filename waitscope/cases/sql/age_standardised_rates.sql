-- Authorities' surgery rates after removing differences in age.
WITH people AS (
    SELECT health_authority, fiscal_year_start, age_band, sum(residents) AS residents
    FROM area_population
    WHERE age_band IN ('0-19', '20-44', '45-64', '65+')
    GROUP BY ALL
), bands AS (
    SELECT
        *,
        sum(residents) OVER (PARTITION BY fiscal_year_start) AS everyone,
        sum(residents) OVER (PARTITION BY fiscal_year_start, age_band) / everyone AS weight,
        sum(residents) OVER authority AS served
    FROM people
    WINDOW authority AS (PARTITION BY health_authority, fiscal_year_start)
    QUALIFY count(*) FILTER (residents > 0) OVER authority = 4 AND everyone > 0
), surgeries AS (
    SELECT
        health_authority, closed_year AS fiscal_year_start,
        CASE WHEN age_years < 20 THEN '0-19' WHEN age_years < 45 THEN '20-44'
             WHEN age_years < 65 THEN '45-64' ELSE '65+' END AS age_band
    FROM $finished_cases
    WHERE health_authority IS NOT NULL AND age_years BETWEEN 0 AND 120
)
SELECT
    health_authority, fiscal_year_start, count(*) AS case_count,
    sum(1e5 / served) AS crude_per_100k, sum(1e5 * weight / residents) AS standardised_per_100k
FROM surgeries LEFT JOIN bands USING (health_authority, fiscal_year_start, age_band)
GROUP BY ALL
