-- Each quarter's backlog, completion rate and distance from the baseline year.
WITH quarters AS (
    SELECT
        fiscal_year, fiscal_year_start, quarter, quarter_number, period_sort_key,
        covid_flag, provisional_flag,
        sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed
    FROM $fact_rows
    GROUP BY ALL
), base AS (SELECT * FROM quarters WHERE fiscal_year_start = 2018)
SELECT
    *,
    round(1000 * total_completed / nullif(total_waiting + total_completed, 0)) / 10 AS completion_rate_pct,
    (SELECT round(avg(total_waiting)) FROM base) AS baseline_avg_waiting_2018_19,
    (SELECT round(avg(total_completed)) FROM base) AS baseline_avg_completed_2018_19,
    (
        SELECT round(1000 * sum(quarters.total_waiting - base.total_waiting)
                     / nullif(sum(base.total_waiting), 0)) / 10
        FROM base
    ) AS waiting_vs_baseline_pct
FROM quarters
