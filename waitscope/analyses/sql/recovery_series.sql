-- The backlog and completions of every quarter.
SELECT fiscal_year, quarter, sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed
FROM $fact_rows
GROUP BY ALL
