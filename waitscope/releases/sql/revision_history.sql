-- Every corrected version of a figure with the span in which it was valid.
SELECT
    revision_id, fiscal_year, quarter, health_authority, hospital_name, procedure_group,
    waiting, completed, percentile_comp_50th, percentile_comp_90th,
    count(*) FILTER (change_type = 'upsert') OVER history::INTEGER AS version,
    issued_at AS valid_from,
    lead(issued_at) OVER history AS valid_to,
    lead(change_type) OVER history AS ended_by,
    valid_to IS NULL AS is_current
FROM $usable_revisions
WINDOW history AS (PARTITION BY key ORDER BY issued_at, revision_id)
QUALIFY change_type = 'upsert'
