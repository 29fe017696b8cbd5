-- The combined figures of each key of the current release.
SELECT
    struct_pack(fiscal_year, quarter, health_authority, hospital_name, procedure_group) AS key,
    period_sort_key, quarter_index,
    {
        waiting: sum(waiting)::BIGINT, completed: sum(completed)::BIGINT,
        p50: max(percentile_comp_50th), p90: max(percentile_comp_90th)
    } AS figures
FROM $fact_rows
GROUP BY ALL
