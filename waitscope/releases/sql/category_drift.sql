-- Authorities, hospitals and procedures that appeared or vanished.
WITH new_labels AS $label_counts, old_labels AS (
    WITH wait_release AS (SELECT * FROM prior_release) SELECT * FROM $label_counts
), drift AS (
    SELECT *, 'new' AS change FROM new_labels ANTI JOIN old_labels USING (column_name, label)
    UNION ALL
    SELECT *, 'vanished' FROM old_labels ANTI JOIN new_labels USING (column_name, label)
)
SELECT column_name, label, change, row_count, starts_with(label, 'All ') AS possible_subtotal FROM drift
