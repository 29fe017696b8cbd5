-- One row per non-null value of the raw release, trimmed.
UNPIVOT (SELECT * EXCLUDE (raw) FROM $trimmed_release) ON COLUMNS(*) INTO NAME column_name VALUE text
