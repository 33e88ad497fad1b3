SELECT DISTINCT own.* EXCLUDE (billed) REPLACE (
    max AS facility_max,
    avg AS facility_avg,
    w_avg AS facility_w_avg,
    med AS facility_med,
    min AS facility_min,
    'Generic Facility' AS facility_name
)
FROM own_side_costs AS own
JOIN bounded_generic_costs AS market
    USING (encounter_code, encounter_variation_code, negotiation_arrangement, negotiated_type)
WHERE billed = 'paired' AND prof_npi IS NOT NULL
    AND entity_type_code = '2' AND aggregation_type != 3
    AND list_has_any(own.service_codes, market.service_codes)
