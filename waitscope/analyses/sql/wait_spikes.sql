-- Quarters in which a median wait jumped against its own preceding year.
WITH medians AS (
    SELECT health_authority, hospital_name, procedure_group, period_sort_key, covid_flag, quarter_index,
           round(sum(p50_tenths * completed) / nullif(sum(completed), 0)) AS x
    FROM $reportable_rows
    GROUP BY ALL
)
SELECT
    health_authority, hospital_name, procedure_group, judged.period_sort_key, judged.covid_flag,
    judged.x / 10 AS hospital_p50,
    avg(earlier.x) / 10 AS previous_mean_p50,
    any_value(judged.x) / avg(earlier.x) AS spike_ratio
FROM medians AS judged
JOIN medians AS earlier USING (health_authority, hospital_name, procedure_group)
WHERE judged.quarter_index - earlier.quarter_index BETWEEN 1 AND 4
GROUP BY ALL
HAVING count(earlier.x) = 4 AND avg(earlier.x) > 0 AND any_value(judged.x) >= 1.5 * avg(earlier.x)
