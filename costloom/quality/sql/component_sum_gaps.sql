WITH parts AS (
    SELECT
        npi, tin_value, billing_code, negotiated_type, service_codes,
        max(negotiated_rates_max) FILTER (billing_code_modifier = ['']) AS global_rate,
        max(negotiated_rates_max) FILTER (billing_code_modifier = ['26']) AS professional_rate,
        max(negotiated_rates_max) FILTER (billing_code_modifier = ['TC']) AS technical_rate
    FROM usable_rates
    WHERE npi IS NOT NULL AND tin_value IS NOT NULL AND billing_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, (professional_rate + technical_rate) / global_rate AS ratio FROM parts WHERE ratio IS NOT NULL
