-- The fact rows of the current release, with the helper columns of typed_release.
SELECT * FROM $typed_release WHERE NOT is_subtotal
