-- Each hospital's peak backlog and the first quarter it was back at its own baseline.
WITH totals AS (
    SELECT health_authority, hospital_name, period_sort_key AS period, sum(waiting)::BIGINT AS total
    FROM $fact_rows
    WHERE health_authority IS NOT NULL AND hospital_name IS NOT NULL AND waiting IS NOT NULL
    GROUP BY ALL
), base AS (
    SELECT health_authority, hospital_name, sum(total) AS base_sum, count(*) AS base_count
    FROM totals WHERE period // 10 = 2018 GROUP BY ALL
), peaks AS (
    SELECT health_authority, hospital_name,
           first(period ORDER BY total DESC, period) AS peak_period, max(total) AS peak_waiting
    FROM totals WHERE period >= 20201 GROUP BY ALL
)
SELECT
    health_authority, hospital_name, base_sum / base_count AS baseline_waiting, peak_period, peak_waiting,
    min(period) FILTER (period > peak_period AND total * base_count <= base_sum) AS recovered_period,
    max(period) AS latest_period,
    arg_max(total, period) AS latest_waiting,
    round(1000 * (latest_waiting * base_count - base_sum) / nullif(base_sum, 0)) / 10 AS latest_vs_baseline_pct
FROM totals
JOIN base USING (health_authority, hospital_name)
LEFT JOIN peaks USING (health_authority, hospital_name)
GROUP BY health_authority, hospital_name, base_sum, base_count, peak_period, peak_waiting
