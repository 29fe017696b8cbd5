-- The dashboard's headline totals and waits.
SELECT
    sum(waiting)::BIGINT AS total_waiting, sum(completed)::BIGINT AS total_completed,
    avg(percentile_comp_50th) AS mean_p50, avg(percentile_comp_90th) AS mean_p90,
    mean_p90 / nullif(mean_p50, 0) AS mean_ratio,
    sum(percentile_comp_50th * weight) / nullif(sum(weight), 0) AS weighted_p50,
    sum(percentile_comp_90th * weight) / nullif(sum(weight), 0) AS weighted_p90,
    weighted_p90 / nullif(weighted_p50, 0) AS weighted_ratio
FROM (SELECT *, if(percentile_suppressed, NULL, completed) AS weight FROM $fact_rows)
