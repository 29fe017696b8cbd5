-- The fact rows after the correction feed is merged into them.
WITH winners AS $latest_revisions
SELECT *, NULL::BIGINT AS revision_id
FROM $clean_release AS fact
WHERE NOT EXISTS (
    SELECT 1 FROM winners
    WHERE key IS NOT DISTINCT FROM struct_pack(
        fact.fiscal_year, fact.quarter, fact.health_authority, fact.hospital_name, fact.procedure_group
    )
)
UNION ALL
SELECT * EXCLUDE (
    p50_tenths, p90_tenths, quarter_index, is_subtotal, waiting_text, raw, issued_at, change_type, key
)
FROM winners WHERE change_type = 'upsert'
