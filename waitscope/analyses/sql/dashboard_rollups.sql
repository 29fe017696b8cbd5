-- The drill-down extract of every subtotal level.
WITH levelled AS (
    SELECT
        *,
        if(NOT percentile_suppressed AND procedure_group <> 'All Other Procedures', completed, NULL) AS weight,
        unnest(['province', 'procedure', 'authority', 'authority_procedure', 'hospital']) AS level
    FROM $fact_rows
)
SELECT
    level, period_sort_key,
    if(level IN ('province', 'procedure'), NULL, health_authority) AS health_authority,
    if(level = 'hospital', hospital_name, NULL) AS hospital_name,
    if(level LIKE '%procedure', procedure_group, NULL) AS procedure_group,
    count(*) AS row_count, count(*) FILTER (percentile_suppressed) AS suppressed_rows,
    sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed,
    round(sum(p50_tenths * weight) / nullif(sum(weight), 0)) / 10 AS weighted_avg_p50,
    round(sum(p90_tenths * weight) / nullif(sum(weight), 0)) / 10 AS weighted_avg_p90
FROM levelled
GROUP BY ALL
