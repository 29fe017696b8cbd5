-- Every statistic of the current raw release against that of the prior one.
SELECT
    column_name, metric, baseline.value AS baseline_value, latest.value AS new_value,
    new_value - baseline_value AS delta
FROM (WITH wait_release AS (SELECT * FROM prior_release) SELECT * FROM $release_profile) AS baseline
JOIN $release_profile AS latest USING (column_name, metric)
