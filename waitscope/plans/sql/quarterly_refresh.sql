-- Each quarter's rows and totals before and after the refresh.
WITH old_table AS (
    SELECT period_sort_key, count(*) AS n, sum(waiting)::BIGINT AS waiting, sum(completed)::BIGINT AS completed
    FROM $prior_fact_rows GROUP BY ALL
), new_table AS (
    SELECT period_sort_key, count(*) AS n, sum(waiting)::BIGINT AS waiting, sum(completed)::BIGINT AS completed
    FROM $fact_rows GROUP BY ALL
)
SELECT
    period_sort_key,
    coalesce(old_table.n, 0) AS rows_before, coalesce(new_table.n, 0) AS rows_after,
    old_table.waiting AS waiting_before, new_table.waiting AS waiting_after,
    old_table.completed AS completed_before, new_table.completed AS completed_after
FROM old_table FULL JOIN new_table USING (period_sort_key)
