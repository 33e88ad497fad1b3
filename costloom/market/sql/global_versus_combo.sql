SELECT
    encounter_type, encounter_code, encounter_name, encounter_variation_code, encounter_variation_name,
    service_codes, entity_type_code,
    med AS global_med,
    max(med) FILTER (aggregation_type != 3 AND entity_type_code = '1') OVER setting
        + max(med) FILTER (aggregation_type != 3 AND entity_type_code = '2') OVER setting AS combo_med,
    global_med / combo_med AS ratio
FROM generic_variation_costs
WINDOW setting AS (
    PARTITION BY
        encounter_type, encounter_code, encounter_name, encounter_variation_code, encounter_variation_name,
        service_codes
)
QUALIFY aggregation_type = 3 AND combo_med IS NOT NULL
