-- The chance of still waiting at the target days, counting those not yet treated.
WITH spells AS (
    SELECT
        procedure_group, listed_year,
        least(closed_on, DATE '2025-03-31') - listed_on AS days,
        count(*) AS cases,
        count(*) FILTER (outcome = 'completed' AND closed_on <= DATE '2025-03-31') AS events
    FROM $dated_cases
    WHERE listed_on <= DATE '2025-03-31' AND coalesce(closed_on >= listed_on, true)
    GROUP BY ALL
), hazards AS (
    SELECT *, events / sum(cases) OVER (PARTITION BY procedure_group, listed_year ORDER BY days DESC) AS hazard
    FROM spells
), curve AS (
    SELECT *, product(1 - hazard) OVER (PARTITION BY procedure_group, listed_year ORDER BY days) AS s
    FROM hazards
)
SELECT
    procedure_group, listed_year AS fiscal_year_start,
    sum(cases)::BIGINT AS case_count, sum(events)::BIGINT AS event_count,
    coalesce(arg_max(s, days) FILTER (days <= 182), 1) AS still_waiting_182,
    coalesce(arg_max(s, days) FILTER (days <= 364), 1) AS still_waiting_364,
    min(days) FILTER (s <= 0.500000001)::INTEGER AS median_days
FROM curve
GROUP BY ALL
