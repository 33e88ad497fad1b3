SELECT
    50000 AS rate_ceiling,
    true AS trim_map_billing_codes,
    true AS clamp_generic_costs,
    true AS provider_costs_from_max
