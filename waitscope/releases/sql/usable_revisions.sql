-- Each upsert or delete that concerns a fact row, once, cleaned as a row of a release.
WITH wait_release AS (SELECT DISTINCT * FROM wait_revisions WHERE change_type IN ('upsert', 'delete'))
SELECT
    *, raw.revision_id, raw.issued_at, raw.change_type,
    struct_pack(fiscal_year, quarter, health_authority, hospital_name, procedure_group) AS key
FROM $fact_rows
