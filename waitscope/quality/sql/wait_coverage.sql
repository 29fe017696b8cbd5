-- How much of each authority's yearly volume the wait analyses can see.
SELECT
    health_authority, fiscal_year_start,
    coalesce(sum(waiting), 0)::BIGINT AS total_waiting,
    coalesce(sum(waiting) FILTER (NOT named), 0)::BIGINT AS unnamed_waiting,
    coalesce(sum(waiting) FILTER (named AND percentile_suppressed), 0)::BIGINT AS suppressed_waiting,
    total_waiting - unnamed_waiting - suppressed_waiting AS covered_waiting,
    100 * covered_waiting / nullif(total_waiting, 0) AS covered_pct
FROM (SELECT *, (procedure_group <> 'All Other Procedures') IS TRUE AS named FROM $fact_rows)
GROUP BY health_authority, fiscal_year_start
