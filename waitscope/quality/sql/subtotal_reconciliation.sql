-- The release's own subtotals against the sums of its detail rows.
WITH typed AS $typed_release, published AS (
    SELECT period_sort_key, health_authority, hospital_name, procedure_group,
           coalesce(sum(waiting), 0)::BIGINT AS published_waiting, count(*) - count(waiting) AS published_unknown
    FROM typed WHERE is_subtotal GROUP BY ALL
), details AS (
    SELECT
        period_sort_key AS period,
        if(grouping(health_authority) = 1, 'All Health Authorities', health_authority) AS authority,
        if(grouping(hospital_name) = 1, 'All Facilities', hospital_name) AS hospital,
        if(grouping(procedure_group) = 1, 'All Procedures', procedure_group) AS procedure,
        count(*) AS n, sum(waiting)::BIGINT AS total, count(*) - count(waiting) AS unknown
    FROM typed WHERE NOT is_subtotal
    GROUP BY period_sort_key, CUBE (health_authority, hospital_name, procedure_group)
)
SELECT
    published.*,
    coalesce(n, 0) AS detail_rows, coalesce(total, 0) AS detail_waiting, coalesce(unknown, 0) AS detail_unknown,
    published_waiting - detail_waiting AS difference,
    CASE WHEN difference = 0 THEN 'match'
         WHEN difference BETWEEN -4 * published_unknown AND 4 * detail_unknown THEN 'within_mask'
         ELSE 'mismatch' END AS status
FROM published
LEFT JOIN details
    ON period = period_sort_key AND authority IS NOT DISTINCT FROM health_authority
    AND hospital IS NOT DISTINCT FROM hospital_name AND procedure IS NOT DISTINCT FROM procedure_group
