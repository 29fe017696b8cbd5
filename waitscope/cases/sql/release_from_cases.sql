-- The release compiled from case records.
WITH events AS (
    SELECT health_authority, hospital_name, procedure_group, quarter_end AS day, NULL AS wait_days
    FROM $open_cases
    UNION ALL
    SELECT health_authority, hospital_name, procedure_group, closed_on, wait_days
    FROM $finished_cases WHERE closed_on <= DATE '2025-03-31'
), cells AS (
    SELECT
        date_trunc('quarter', day) - INTERVAL 3 MONTH AS shifted,
        health_authority, hospital_name, procedure_group,
        count(*) - count(wait_days) AS listed, count(wait_days) AS done,
        quantile_disc(wait_days, [0.5, 0.9])::DOUBLE[] AS waits
    FROM events GROUP BY ALL
)
SELECT
    printf('%04d/%02d', year(shifted), (year(shifted) + 1) % 100) AS fiscal_year,
    'Q' || quarter(shifted) AS quarter,
    health_authority, hospital_name, procedure_group,
    if(listed BETWEEN 1 AND 4, '<5', listed::VARCHAR) AS waiting,
    if(done BETWEEN 1 AND 4, '<5', done::VARCHAR) AS completed,
    if(done >= 5, waits[1], NULL) AS percentile_comp_50th,
    if(done >= 5, waits[2], NULL) AS percentile_comp_90th
FROM cells
