-- The share of high-volume procedure quarters that meet the targets.
SELECT
    health_authority, fiscal_year,
    count(*) AS group_count, count(fully_compliant) AS rated_count,
    avg(p50_compliant::INTEGER) AS p50_rate,
    avg(p90_compliant::INTEGER) AS p90_rate,
    avg(fully_compliant::INTEGER) AS full_rate,
    coalesce(sum(total_waiting) FILTER (NOT fully_compliant), 0)::BIGINT AS waiting_in_breach
FROM $benchmark_compliance
GROUP BY ALL
