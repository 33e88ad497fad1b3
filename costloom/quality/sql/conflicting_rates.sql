SELECT
    npi, tin_value, billing_code, billing_code_modifier, service_codes, negotiation_arrangement, negotiated_type,
    count(*) AS rate_rows,
    count(DISTINCT negotiated_rates_max) AS distinct_rates,
    min(negotiated_rates_max) AS lowest_rate,
    max(negotiated_rates_max) AS highest_rate,
    max(negotiated_rates_max) / min(negotiated_rates_max) AS spread
FROM usable_rates
GROUP BY ALL
HAVING distinct_rates > 1
