-- Procedures ranked by yearly waiting volume, each against itself five years earlier.
WITH years AS (
    SELECT
        procedure_group, min(fiscal_year) AS fiscal_year, fiscal_year_start,
        bool_or(covid_flag)::INTEGER AS covid_flag, bool_or(provisional_flag)::INTEGER AS provisional_flag,
        sum(waiting)::BIGINT AS annual_waiting, sum(completed)::BIGINT AS annual_completed
    FROM $named_rows
    GROUP BY procedure_group, fiscal_year_start
), shifted AS (
    SELECT procedure_group, fiscal_year_start + 5 AS fiscal_year_start,
           annual_waiting AS waiting_5yr_ago, annual_completed AS completed_5yr_ago
    FROM years
)
SELECT
    *,
    annual_waiting - waiting_5yr_ago AS waiting_5yr_change_abs,
    if(waiting_5yr_ago > 0, round(1000 * waiting_5yr_change_abs / waiting_5yr_ago) / 10, NULL)
        AS waiting_5yr_change_pct,
    row_number() OVER (
        PARTITION BY fiscal_year_start ORDER BY annual_waiting DESC NULLS LAST, procedure_group
    )::INTEGER AS rank_by_waiting
FROM years LEFT JOIN shifted USING (procedure_group, fiscal_year_start)
