-- The fact rows of named procedures that have a median wait.
SELECT * FROM $named_rows WHERE NOT percentile_suppressed
