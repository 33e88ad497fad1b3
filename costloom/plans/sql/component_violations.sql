WITH whole AS (
    SELECT *
    FROM specialty_matched_rates
    QUALIFY list_contains(billing_code_modifier, '')
        AND bool_or(list_contains(billing_code_modifier, 'TC')) OVER (PARTITION BY billing_code)
),
part AS (
    SELECT DISTINCT
        npi, tin_value, billing_code, billing_code_modifier, service_codes, negotiation_arrangement,
        negotiated_type, negotiated_rates_max
    FROM specialty_matched_rates
    WHERE list_has_any(billing_code_modifier, ['TC', '26'])
)
SELECT
    npi, tin_value, billing_code,
    whole.negotiated_rates_max AS global_rate,
    part.negotiated_rates_max AS component_rate,
    whole.billing_code_modifier AS global_modifiers,
    part.billing_code_modifier AS component_modifiers,
    negotiation_arrangement, negotiated_type, part.service_codes
FROM whole
JOIN part USING (npi, tin_value, billing_code, negotiation_arrangement, negotiated_type)
WHERE global_rate < component_rate AND list_has_any(whole.service_codes, part.service_codes)
