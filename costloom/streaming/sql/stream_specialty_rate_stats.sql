SELECT
    specialty_code, billing_code,
    count(*) AS updates,
    min(negotiated_rates_max) AS lowest_rate,
    max(negotiated_rates_max) AS highest_rate,
    avg(negotiated_rates_max) AS mean_rate
FROM usable_updates
JOIN performed_by_provider USING (npi, billing_code)
WHERE list_contains(billing_code_modifier, '')
GROUP BY ALL
