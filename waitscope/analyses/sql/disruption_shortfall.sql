-- Surgeries lost since the disruption began, and whether they have been made up.
WITH totals AS (
    SELECT health_authority, procedure_group, quarter_number, period_sort_key, sum(completed)::BIGINT AS total
    FROM $named_rows
    WHERE completed IS NOT NULL
    GROUP BY ALL
)
SELECT
    health_authority, procedure_group, later.period_sort_key,
    later.total AS total_completed, base.total AS baseline_completed,
    base.total - later.total AS shortfall,
    sum(shortfall) OVER (
        PARTITION BY health_authority, procedure_group ORDER BY later.period_sort_key
    )::BIGINT AS cumulative_shortfall,
    cumulative_shortfall <= 0 AS caught_up
FROM totals AS later
JOIN totals AS base USING (health_authority, procedure_group, quarter_number)
WHERE later.period_sort_key >= 20201 AND base.period_sort_key // 10 = 2018
