-- A repeatable sample of the latest quarter's figures from every authority.
WITH fact AS $fact_rows, candidates AS (
    SELECT
        health_authority, hospital_name, procedure_group, period_sort_key,
        sha256(period_sort_key || '|' || hospital_name || '|' || procedure_group) AS sample_hash,
        sum(waiting)::BIGINT AS waiting, sum(completed)::BIGINT AS completed
    FROM fact
    WHERE period_sort_key = (SELECT max(period_sort_key) FROM fact)
      AND health_authority IS NOT NULL AND sample_hash IS NOT NULL
    GROUP BY ALL
)
SELECT
    health_authority, hospital_name, procedure_group, period_sort_key,
    row_number() OVER (authority ORDER BY sample_hash, hospital_name)::INTEGER AS sample_rank,
    sample_hash, count(*) OVER authority AS candidate_count, waiting, completed
FROM candidates
WINDOW authority AS (PARTITION BY health_authority)
QUALIFY sample_rank <= 10
