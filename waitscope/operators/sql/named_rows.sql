-- The fact rows of named procedures.
SELECT * FROM $fact_rows WHERE procedure_group <> 'All Other Procedures'
