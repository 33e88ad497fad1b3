WITH estimates AS (
    SELECT
        prof_npi, encounter_code, encounter_variation_code,
        round(min(prof_med + facility_med + coalesce(contributing_med, 0)), 4) AS estimate
    FROM link_professional_generic_facility
    GROUP BY ALL
)
SELECT
    encounter_code, encounter_variation_code, affiliation,
    count(*) AS professionals,
    count(estimate) AS estimated,
    count(*) FILTER (estimate > price * 1.100001) AS overestimated,
    count(*) FILTER (estimate < price * 0.899999) AS underestimated,
    avg(price) FILTER (estimate IS NOT NULL) AS mean_price,
    avg(estimate) AS mean_estimate,
    avg(abs(estimate - price)) AS mean_error,
    max(abs(estimate - price)) AS largest_error
FROM affiliated_encounter_costs
LEFT JOIN estimates USING (prof_npi, encounter_code, encounter_variation_code)
WHERE affiliation IS NOT NULL
GROUP BY ALL
