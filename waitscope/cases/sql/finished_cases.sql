-- The cases that ended in surgery, with both dates in order.
SELECT * FROM $dated_cases WHERE wait_days IS NOT NULL
