-- Transferred patients' whole waits, counted from their first listing.
WITH RECURSIVE cases AS $dated_cases, reached AS (
    SELECT
        case_id, if(prior_case_id IS NULL, 'complete', 'broken') AS status,
        case_id AS first_case_id, listed_on AS first_listed_on, 0 AS transfer_count
    FROM cases
    WHERE prior_case_id IS NULL OR prior_case_id NOT IN (SELECT case_id FROM cases)
    UNION ALL
    SELECT cases.case_id, status, first_case_id, first_listed_on, transfer_count + 1
    FROM cases JOIN reached ON cases.prior_case_id = reached.case_id
)
SELECT
    case_id, coalesce(status, 'loop') AS chain_status, first_case_id, first_listed_on, transfer_count,
    wait_days AS recorded_wait_days,
    if(wait_days IS NULL, NULL, closed_on - first_listed_on)::INTEGER AS total_wait_days
FROM cases LEFT JOIN reached USING (case_id)
WHERE prior_case_id IS NOT NULL
