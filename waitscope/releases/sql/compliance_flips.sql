-- Published target verdicts that the new release overturns.
SELECT
    procedure_group, now.health_authority, fiscal_year, quarter,
    was.weighted_avg_p50 AS prior_p50, now.weighted_avg_p50 AS new_p50,
    was.weighted_avg_p90 AS prior_p90, now.weighted_avg_p90 AS new_p90,
    was.fully_compliant AS prior_compliant, now.fully_compliant AS new_compliant
FROM (WITH wait_release AS (SELECT * FROM prior_release) SELECT * FROM $compliance_all_procedures) AS was
JOIN $compliance_all_procedures AS now USING (procedure_group, fiscal_year, quarter)
WHERE was.health_authority IS NOT DISTINCT FROM now.health_authority
  AND was.fully_compliant IS DISTINCT FROM now.fully_compliant
