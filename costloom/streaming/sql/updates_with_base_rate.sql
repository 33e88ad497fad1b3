WITH bases AS (
    SELECT
        struct_pack(
            npi, tin_value, billing_code, billing_code_modifier, service_codes,
            negotiation_arrangement, negotiated_type
        )::JSON AS rate_key,
        max(negotiated_rates_max) AS base_rate
    FROM usable_rates
    GROUP BY ALL
)
SELECT * FROM usable_updates JOIN bases USING (rate_key)
