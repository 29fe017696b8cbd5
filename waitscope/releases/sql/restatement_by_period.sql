-- How much each past quarter was revised.
SELECT
    period_sort_key,
    max(quarter_index) OVER () - quarter_index AS age_quarters,
    count(was) FILTER (now IS NOT NULL) AS shared_keys,
    count(*) FILTER (change = 'revised') AS revised_keys,
    count(*) FILTER (change = 'added') AS added_keys,
    count(*) FILTER (change = 'removed') AS removed_keys,
    100 * revised_keys / nullif(shared_keys, 0) AS revised_pct,
    coalesce(sum(now.waiting - was.waiting), 0)::BIGINT AS net_waiting_change,
    coalesce(sum(abs(now.waiting - was.waiting)), 0)::BIGINT AS gross_waiting_change
FROM $compared_keys
GROUP BY period_sort_key, quarter_index
HAVING count(was) > 0
