SELECT
    update_id, npi, tin_value, billing_code, billing_code_modifier, service_codes,
    negotiation_arrangement, negotiated_type, negotiated_rates_max AS rate, published_at, first_published_at
FROM last_rate_updates
JOIN (SELECT rate_key, min(published_at) AS first_published_at FROM keyed_rate_updates GROUP BY ALL) USING (rate_key)
WHERE change_kind != 'delete'
