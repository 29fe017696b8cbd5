-- The totals of the prior release once its provisional year is reloaded.
SELECT health_authority, period_sort_key, count(*) AS row_count,
       sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed
FROM (
    SELECT * FROM $prior_fact_rows WHERE fiscal_year_start <> 2024
    UNION ALL
    SELECT * FROM $fact_rows WHERE fiscal_year_start = 2024
)
GROUP BY ALL
