-- The winning revision of each key.
SELECT * FROM $usable_revisions
QUALIFY row_number() OVER (PARTITION BY key ORDER BY issued_at DESC, revision_id DESC) = 1
