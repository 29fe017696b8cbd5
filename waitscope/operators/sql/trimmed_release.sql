-- Every raw row with its nine values trimmed of Unicode white space, and as stored in `raw`.
SELECT
    regexp_replace(
        COLUMNS('^(fiscal_year|quarter|health_.*|hospital_.*|procedure_.*|waiting|completed|percentile_.*)\z'),
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g'
    ),
    stored AS raw
FROM wait_release AS stored
