-- Each case's place in the fiscal calendar, and its wait in days.
SELECT
    case_id,
    printf('%04d/%02d', listed_year, (listed_year + 1) % 100) AS listed_fiscal_year,
    'Q' || listed_period % 10 AS listed_quarter,
    listed_period AS listed_period_key,
    printf('%04d/%02d', closed_year, (closed_year + 1) % 100) AS closed_fiscal_year,
    'Q' || closed_period % 10 AS closed_quarter,
    closed_period AS closed_period_key,
    wait_days
FROM $dated_cases
