-- The subtotal rows under each label, and the waiting they would double-count.
WITH labels (column_name, subtotal_label) AS (
    VALUES ('health_authority', 'All Health Authorities'), ('hospital_name', 'All Facilities'),
           ('procedure_group', 'All Procedures'), ('any', NULL)
), cells AS (
    SELECT * FROM (SELECT *, NULL::VARCHAR AS "any" FROM $parsed_release WHERE is_subtotal)
    UNPIVOT INCLUDE NULLS (text FOR name IN (health_authority, hospital_name, procedure_group, "any"))
)
SELECT column_name, subtotal_label, count(name) AS row_count, coalesce(sum(waiting), 0) AS waiting_sum
FROM labels LEFT JOIN cells ON name = column_name AND text IS NOT DISTINCT FROM subtotal_label
GROUP BY ALL
