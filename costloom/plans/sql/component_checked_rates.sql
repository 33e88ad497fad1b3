SELECT rate.*
FROM specialty_matched_rates AS rate
ANTI JOIN component_violations AS offender
    ON (rate.npi, rate.tin_value, rate.billing_code, rate.negotiation_arrangement, rate.negotiated_type)
        = (offender.npi, offender.tin_value, offender.billing_code, offender.negotiation_arrangement,
            offender.negotiated_type)
    AND list_has_any(rate.billing_code_modifier, ['TC', '26'])
    AND list_has_any(rate.service_codes, offender.service_codes)
