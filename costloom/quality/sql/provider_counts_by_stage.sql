SELECT stage, entity_type_code, count(DISTINCT npi) AS providers
FROM (
    SELECT 'merged_rates' AS stage, entity_type_code, npi FROM merged_rates
    UNION ALL SELECT 'specialty_matched_rates', entity_type_code, npi FROM specialty_matched_rates
    UNION ALL SELECT 'prepare_encounter_rates', entity_type_code, npi FROM prepare_encounter_rates
    UNION ALL SELECT 'provider_variation_costs', entity_type_code, npi FROM provider_variation_costs
)
GROUP BY ALL
