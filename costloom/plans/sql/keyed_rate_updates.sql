SELECT DISTINCT
    *,
    struct_pack(
        npi, tin_value, billing_code, billing_code_modifier, service_codes, negotiation_arrangement, negotiated_type
    )::JSON AS rate_key
FROM rate_updates
