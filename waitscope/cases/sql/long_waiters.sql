-- How long the patients still on the list at each quarter end have waited.
SELECT
    health_authority, hospital_name, quarter_end,
    count(*) AS open_cases,
    count(*) FILTER (days > 182) AS over_182_days, count(*) FILTER (days > 364) AS over_364_days,
    quantile_disc(days, 0.5) AS median_days, max(days) AS longest_days
FROM (SELECT *, (quarter_end - listed_on)::INTEGER AS days FROM $open_cases)
GROUP BY ALL
