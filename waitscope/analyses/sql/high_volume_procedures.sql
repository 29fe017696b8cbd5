-- Every year's waiting-volume quartiles of the procedures.
WITH tiles AS (
    SELECT
        fiscal_year_start, procedure_group, sum(waiting)::BIGINT AS total_waiting,
        ntile(4) OVER (
            PARTITION BY fiscal_year_start ORDER BY total_waiting NULLS LAST, procedure_group
        )::INTEGER AS volume_quartile
    FROM $named_rows
    GROUP BY fiscal_year_start, procedure_group
)
SELECT
    *,
    volume_quartile = 4 AS high_volume,
    procedure_group IN (
        SELECT procedure_group FROM tiles WHERE fiscal_year_start = 2023 AND volume_quartile = 4
    ) AS in_2023_cohort
FROM tiles
