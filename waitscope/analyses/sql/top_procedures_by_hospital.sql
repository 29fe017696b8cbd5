-- Each hospital's five longest wait lists in every year.
WITH lists AS (
    SELECT health_authority, hospital_name, fiscal_year_start, procedure_group,
           sum(waiting)::BIGINT AS annual_waiting
    FROM $named_rows
    WHERE health_authority IS NOT NULL AND hospital_name IS NOT NULL AND waiting IS NOT NULL
    GROUP BY ALL
)
SELECT
    health_authority, hospital_name, fiscal_year_start,
    row_number() OVER (hospital ORDER BY annual_waiting DESC, procedure_group)::INTEGER AS rank_by_waiting,
    procedure_group, annual_waiting,
    100 * annual_waiting / nullif(sum(annual_waiting) OVER hospital, 0) AS share_pct
FROM lists
WINDOW hospital AS (PARTITION BY health_authority, hospital_name, fiscal_year_start)
QUALIFY rank_by_waiting <= 5
