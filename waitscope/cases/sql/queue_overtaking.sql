-- How often each queue treats later arrivals first.
WITH cases AS (
    SELECT case_id, listed_on, closed_on,
           struct_pack(health_authority, hospital_name, procedure_group, urgency) AS queue
    FROM $finished_cases
), overtaken AS (
    SELECT own.queue, own.case_id, count(other.case_id) AS times
    FROM cases AS own
    LEFT JOIN cases AS other
        ON other.queue IS NOT DISTINCT FROM own.queue
        AND other.listed_on > own.listed_on AND other.closed_on < own.closed_on
    GROUP BY ALL
), queues AS (
    SELECT queue, count(*) AS case_count, sum(times)::BIGINT AS overtaking_pairs,
           count(*) FILTER (times > 0) AS overtaken_cases
    FROM overtaken GROUP BY queue
)
SELECT
    unnest(queue), * EXCLUDE (queue),
    2 * overtaking_pairs / nullif(case_count * (case_count - 1), 0) AS overtaking_rate
FROM queues
