-- Procedures that first appear mid-series, beside the residual group at that time.
WITH totals AS (
    SELECT procedure_group, period_sort_key, quarter_index, sum(waiting)::BIGINT AS total
    FROM $fact_rows GROUP BY ALL
), residual AS (
    SELECT * FROM totals WHERE procedure_group = 'All Other Procedures'
), starts AS (
    SELECT * FROM totals
    WHERE procedure_group <> 'All Other Procedures'
    QUALIFY quarter_index = min(quarter_index) OVER (PARTITION BY procedure_group)
)
SELECT
    starts.procedure_group,
    starts.period_sort_key AS first_period,
    starts.quarter_index - (SELECT min(quarter_index) FROM totals) AS quarters_late,
    starts.total AS first_waiting,
    earlier.total AS residual_waiting_before,
    same.total AS residual_waiting_after
FROM starts
LEFT JOIN residual AS earlier ON earlier.quarter_index = starts.quarter_index - 1
LEFT JOIN residual AS same ON same.quarter_index = starts.quarter_index
WHERE starts.quarter_index > (SELECT min(quarter_index) FROM totals)
