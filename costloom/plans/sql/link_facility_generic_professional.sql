SELECT DISTINCT own.* EXCLUDE (billed) REPLACE (
    max AS prof_max,
    avg AS prof_avg,
    w_avg AS prof_w_avg,
    med AS prof_med,
    min AS prof_min,
    'Generic' AS last_name,
    market.service_codes AS service_codes
)
FROM own_side_costs AS own
JOIN bounded_generic_costs AS market
    USING (encounter_code, encounter_variation_code, negotiation_arrangement, negotiated_type)
WHERE billed = 'paired' AND facility_npi IS NOT NULL
    AND entity_type_code = '1' AND aggregation_type != 3
    AND list_has_any(own.service_codes, market.service_codes)
