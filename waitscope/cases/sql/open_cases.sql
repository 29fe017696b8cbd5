-- One row per case and quarter end, up to the extract, on which it was on the list.
WITH ends AS (
    SELECT *, unnest(generate_series(
        date_trunc('quarter', listed_on) + INTERVAL 3 MONTH, DATE '2025-04-01', INTERVAL 3 MONTH
    ))::DATE - 1 AS quarter_end
    FROM $dated_cases
)
SELECT * FROM ends WHERE closed_on IS NULL OR closed_on > quarter_end
