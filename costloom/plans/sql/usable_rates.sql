SELECT *
FROM negotiated_rates
WHERE negotiation_arrangement = 'ffs'
    AND negotiated_type IN ('fee schedule', 'negotiated', 'derived')
    AND billing_code_type != 'RC'
    AND negotiated_rates_max > 0
    AND negotiated_rates_max < (SELECT rate_ceiling FROM rule_values)
