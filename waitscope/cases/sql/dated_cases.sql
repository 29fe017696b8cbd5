-- Each case once, with its fiscal periods, standard urgency and, if it is finished, its wait.
SELECT
    * EXCLUDE (urgency),
    year(listed_on - INTERVAL 3 MONTH)::INTEGER AS listed_year,
    (listed_year * 10 + quarter(listed_on - INTERVAL 3 MONTH))::INTEGER AS listed_period,
    year(closed_on - INTERVAL 3 MONTH)::INTEGER AS closed_year,
    (closed_year * 10 + quarter(closed_on - INTERVAL 3 MONTH))::INTEGER AS closed_period,
    if(outcome = 'completed' AND closed_on >= listed_on, closed_on - listed_on, NULL)::INTEGER AS wait_days,
    coalesce(nullif(regexp_extract(
        lower(urgency), '^[\t-\r\x{85}\pZ]*(elective|semi-urgent|urgent)[\t-\r\x{85}\pZ]*\z', 1
    ), ''), 'unknown') AS urgency
FROM (SELECT DISTINCT * FROM wait_cases)
