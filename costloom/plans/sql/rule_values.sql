-- The values in which the base rules differ from the revised ones.
SELECT
    1000000 AS rate_ceiling,
    false AS trim_map_billing_codes,
    false AS clamp_generic_costs,
    false AS provider_costs_from_max
