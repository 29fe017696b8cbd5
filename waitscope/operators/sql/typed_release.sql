-- The subtotal and detail rows that can be typed, with their percentiles also in whole tenths.
SELECT
    fiscal_year, quarter, health_authority, hospital_name, procedure_group,
    if(parsed.waiting IS NULL, NULL, try_cast(waiting_text AS BIGINT)) AS waiting,
    if(parsed.completed IS NULL, NULL, try_cast(completed_text AS BIGINT)) AS completed,
    round_even(p50 * 10, 0) / 10 AS percentile_comp_50th,
    round_even(p90 * 10, 0) / 10 AS percentile_comp_90th,
    p50 IS NULL AS percentile_suppressed,
    (p50 IS NULL AND parsed.completed > 0) IS TRUE AS anomalous_percentile,
    try_cast(fiscal_year[1:4] AS INTEGER) AS fiscal_year_start,
    try_cast(quarter[2] AS INTEGER) AS quarter_number,
    fiscal_year_start * 10 + quarter_number AS period_sort_key,
    fiscal_year_start IN (2020, 2021) AS covid_flag,
    fiscal_year = '2024/25' AS provisional_flag,
    try_cast(round_even(p50 * 10, 0) AS HUGEINT) AS p50_tenths,
    try_cast(round_even(p90 * 10, 0) AS HUGEINT) AS p90_tenths,
    fiscal_year_start * 4 + quarter_number - 1 AS quarter_index,
    is_subtotal, waiting_text, raw
FROM $parsed_release AS parsed
WHERE reason IS NULL
