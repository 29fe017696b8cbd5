-- Each hospital's cases, and how many of them have each kind of fault.
SELECT
    health_authority, hospital_name,
    count(*) AS case_count,
    count(*) FILTER (copies > 1) AS repeated,
    count(*) - count(patient_id) AS no_patient,
    count(*) - count(age_years) AS no_age,
    count(*) - count(procedure_group) AS no_procedure,
    count(*) - count(listed_on) AS no_listing_date,
    count(*) FILTER (closed_on < listed_on) AS closed_before_listed,
    count(*) FILTER ((closed_on IS NULL) <> (outcome IS NULL)) AS half_closed,
    count(*) FILTER (closed_on IS NULL AND listed_on < DATE '2025-03-31' - 1095) AS stale,
    count(*) FILTER (age_years < 0 OR age_years > 120) AS impossible_age,
    count(*) FILTER (urgency = 'unknown') AS unknown_urgency
FROM $dated_cases
JOIN (SELECT case_id, count(*) AS copies FROM wait_cases GROUP BY ALL) USING (case_id)
GROUP BY ALL
