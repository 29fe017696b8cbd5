-- Bounds on each authority's true backlog, given that small counts are masked.
SELECT
    health_authority, period_sort_key,
    coalesce(sum(waiting), 0)::BIGINT AS reported_waiting,
    count(*) FILTER (waiting_text = '<5') AS masked_rows,
    count(*) - count(waiting) - masked_rows AS unknown_rows,
    reported_waiting + masked_rows AS waiting_at_least,
    reported_waiting + 4 * masked_rows AS waiting_at_most
FROM $fact_rows
GROUP BY health_authority, period_sort_key
