-- The rows holding each trimmed authority, hospital and procedure label of the raw release.
SELECT column_name, text AS label, count(*) AS row_count
FROM $trimmed_cells
WHERE column_name IN ('health_authority', 'hospital_name', 'procedure_group')
GROUP BY ALL
