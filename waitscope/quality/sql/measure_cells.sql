-- One row per non-null measure of the raw release, with its number if it is numeric.
SELECT
    column_name, text,
    CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(text AS DOUBLE))
         THEN try_cast(text AS DOUBLE) END AS number
FROM $trimmed_cells
WHERE column_name IN ('waiting', 'completed', 'percentile_comp_50th', 'percentile_comp_90th')
