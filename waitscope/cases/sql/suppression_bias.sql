-- How far withholding small groups moves each authority's weighted median wait.
WITH cells AS (
    SELECT health_authority, closed_year, count(*) AS n, quantile_disc(wait_days, 0.5) AS p50
    FROM $finished_cases
    WHERE closed_on <= DATE '2025-03-31'
    GROUP BY health_authority, hospital_name, procedure_group, closed_year, closed_period
)
SELECT
    health_authority, closed_year AS fiscal_year_start,
    sum(n)::BIGINT AS case_count,
    sum(if(n < 5, n, 0))::BIGINT AS hidden_cases,
    100 * hidden_cases / case_count AS hidden_pct,
    sum(p50 * n) FILTER (n >= 5) / sum(n) FILTER (n >= 5) AS published_p50,
    sum(p50 * n) / sum(n) AS complete_p50,
    published_p50 - complete_p50 AS bias_days
FROM cells
GROUP BY health_authority, closed_year
