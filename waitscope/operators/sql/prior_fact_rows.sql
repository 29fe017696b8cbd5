-- The fact rows of the prior release.
WITH wait_release AS (SELECT * FROM prior_release)
SELECT * FROM $fact_rows
