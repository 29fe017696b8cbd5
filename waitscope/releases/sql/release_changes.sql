-- Every key added, removed or revised, with old and new figures.
SELECT
    unnest(key), change,
    was.waiting AS prior_waiting, now.waiting AS new_waiting,
    was.completed AS prior_completed, now.completed AS new_completed,
    was.p50 AS prior_p50, now.p50 AS new_p50, was.p90 AS prior_p90, now.p90 AS new_p90
FROM $compared_keys
WHERE change IS NOT NULL
