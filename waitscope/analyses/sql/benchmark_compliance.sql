-- High-volume procedures against the wait targets, per authority and quarter.
SELECT * FROM $compliance_all_procedures
WHERE procedure_group IN (SELECT procedure_group FROM $high_volume_procedures WHERE in_2023_cohort)
