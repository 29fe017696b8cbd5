-- Net demand on every list, and the time it would take to clear.
WITH totals AS (
    SELECT health_authority, hospital_name, procedure_group, period_sort_key, quarter_index,
           sum(waiting)::BIGINT AS waiting, sum(completed)::BIGINT AS completed
    FROM $fact_rows
    GROUP BY ALL
), looked_back AS (
    SELECT
        health_authority, hospital_name, procedure_group, own.period_sort_key, own.waiting, own.completed,
        max(own.waiting - earlier.waiting + own.completed)
            FILTER (earlier.quarter_index = own.quarter_index - 1) AS net_additions,
        if(count(earlier.completed) = 4, sum(earlier.completed), NULL)::BIGINT AS completed_last_year
    FROM totals AS own
    JOIN totals AS earlier USING (health_authority, hospital_name, procedure_group)
    WHERE own.quarter_index - earlier.quarter_index BETWEEN 0 AND 3
    GROUP BY ALL
)
SELECT *, if(completed_last_year > 0, 4 * waiting / completed_last_year, NULL) AS quarters_to_clear
FROM looked_back
