SELECT
    whole.update_id AS global_update_id,
    part.update_id AS component_update_id,
    npi, tin_value, billing_code,
    whole.negotiated_rates_max AS global_rate,
    part.negotiated_rates_max AS component_rate
FROM usable_updates AS whole
JOIN usable_updates AS part USING (npi, tin_value, billing_code, negotiated_type)
WHERE list_contains(whole.billing_code_modifier, '')
    AND list_has_any(part.billing_code_modifier, ['TC', '26'])
    AND list_has_any(whole.service_codes, part.service_codes)
    AND abs(epoch_us(whole.published_at) - epoch_us(part.published_at)) <= epoch_us(INTERVAL 168 HOURS)
    AND global_rate < component_rate
