-- Provider costs under the linked table's names, with the contributing cost and an empty other side.
WITH own AS (
    SELECT
        *,
        provider_first_line_business_practice_location_address AS address1,
        provider_second_line_business_practice_location_address AS address2,
        provider_business_practice_location_address_city_name AS city,
        provider_business_practice_location_address_state_name AS state,
        provider_business_practice_location_address_postal_code AS zip
    FROM provider_variation_costs
    WHERE entity_type_code IN ('1', '2')
),
sided AS (
    SELECT *, if(entity_type_code = '1', own, NULL) AS prof, if(entity_type_code = '2', own, NULL) AS facility
    FROM own
)
SELECT
    sided.encounter_type, encounter_code, sided.encounter_name, encounter_variation_code,
    sided.encounter_variation_name, internal_code,
    prof.npi AS prof_npi,
    prof.tin_value AS prof_tin,
    if(prof IS NULL, 0, prof.max) AS prof_max,
    if(prof IS NULL, 0, prof.avg) AS prof_avg,
    if(prof IS NULL, 0, prof.w_avg) AS prof_w_avg,
    if(prof IS NULL, 0, prof.med) AS prof_med,
    if(prof IS NULL, 0, prof.min) AS prof_min,
    prof.last_name AS last_name,
    prof.first_name AS first_name,
    prof.address1 AS prof_address1,
    prof.address2 AS prof_address2,
    prof.city AS prof_city,
    prof.state AS prof_state,
    prof.zip AS prof_zip,
    facility.npi AS facility_npi,
    facility.tin_value AS facility_tin,
    if(facility IS NULL, 0, facility.max) AS facility_max,
    if(facility IS NULL, 0, facility.avg) AS facility_avg,
    if(facility IS NULL, 0, facility.w_avg) AS facility_w_avg,
    if(facility IS NULL, 0, facility.med) AS facility_med,
    if(facility IS NULL, 0, facility.min) AS facility_min,
    facility.provider_organization_name AS facility_name,
    facility.provider_other_organization_name AS facility_other_name,
    facility.address1 AS facility_address1,
    facility.address2 AS facility_address2,
    facility.city AS facility_city,
    facility.state AS facility_state,
    facility.zip AS facility_zip,
    extra.max AS contributing_max,
    extra.average AS contributing_avg,
    extra.median AS contributing_med,
    extra.min AS contributing_min,
    negotiation_arrangement, negotiated_type, service_codes,
    CASE WHEN aggregation_type = 3 THEN 'global' WHEN side_count = 1 THEN 'alone' WHEN side_count = 2 THEN 'paired' END
        AS billed
FROM sided
LEFT JOIN variation_sides USING (encounter_variation_code)
LEFT JOIN contributing_rollup AS extra USING (encounter_code, encounter_variation_code)
