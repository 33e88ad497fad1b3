WITH sides AS (
    SELECT
        npi, encounter_code, encounter_variation_code, entity_type_code, service_codes, med,
        nullif(tin_value, '') AS tin,
        nullif(upper(trim(provider_business_practice_location_address_state_name, ' ')), '') AS state,
        nullif(upper(trim(provider_business_practice_location_address_city_name, ' ')), '') AS city
    FROM provider_variation_costs
    JOIN variation_sides USING (encounter_variation_code)
    WHERE aggregation_type != 3 AND side_count = 2
),
extras AS (
    SELECT encounter_code, encounter_variation_code, min(coalesce(median, 0)) AS extra
    FROM contributing_rollup
    GROUP BY ALL
),
pairs AS (
    SELECT
        prof.npi AS prof_npi, encounter_code, encounter_variation_code,
        if(prof.tin = facility.tin, 'tin', 'city') AS affiliation,
        facility.npi AS facility_npi,
        round(prof.med + facility.med + coalesce(extra, 0), 4) AS price
    FROM sides AS prof
    JOIN sides AS facility USING (encounter_code, encounter_variation_code)
    LEFT JOIN extras USING (encounter_code, encounter_variation_code)
    WHERE prof.entity_type_code = '1' AND facility.entity_type_code = '2'
        AND list_has_any(prof.service_codes, facility.service_codes)
        AND (prof.tin = facility.tin OR prof.state = facility.state AND prof.city = facility.city)
),
best AS (
    SELECT *, count(DISTINCT facility_npi)
        OVER (PARTITION BY prof_npi, encounter_code, encounter_variation_code, affiliation) AS facilities
    FROM pairs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY prof_npi, encounter_code, encounter_variation_code
        ORDER BY affiliation = 'city', price, facility_npi
    )
)
SELECT * REPLACE (coalesce(facilities, 0) AS facilities)
FROM (SELECT DISTINCT npi AS prof_npi, encounter_code, encounter_variation_code FROM sides WHERE entity_type_code = '1')
LEFT JOIN best USING (prof_npi, encounter_code, encounter_variation_code)
