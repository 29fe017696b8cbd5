-- Every raw row with its measures read as numbers, and the reason if it can't be typed.
WITH numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(text AS DOUBLE))
             THEN try_cast(text AS DOUBLE) END
        FOR text IN [waiting, completed, percentile_comp_50th, percentile_comp_90th]
    ] AS number
    FROM $trimmed_release
)
SELECT
    fiscal_year, quarter, health_authority, hospital_name, procedure_group, raw,
    waiting AS waiting_text, completed AS completed_text,
    number[1] AS waiting, number[2] AS completed, number[3] AS p50, number[4] AS p90,
    coalesce(
        health_authority = 'All Health Authorities'
        OR hospital_name = 'All Facilities'
        OR procedure_group = 'All Procedures',
        false
    ) AS is_subtotal,
    CASE
        WHEN regexp_matches(fiscal_year, '^[0-9]{4}') IS NOT TRUE THEN 'bad_year'
        WHEN (quarter IN ('Q1', 'Q2', 'Q3', 'Q4')) IS NOT TRUE THEN 'bad_quarter'
        WHEN list_bool_or([n <> floor(n) OR abs(n) > pow(2, 63) FOR n IN number[1:2]]) THEN 'bad_count'
    END AS reason
FROM numbers
