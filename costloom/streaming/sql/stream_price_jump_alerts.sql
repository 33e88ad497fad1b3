SELECT
    update_id, published_at, npi, tin_value, billing_code, base_rate,
    negotiated_rates_max AS new_rate,
    if(new_rate > base_rate, 'up', 'down') AS direction
FROM updates_with_base_rate
WHERE new_rate NOT BETWEEN base_rate / 2 AND base_rate * 2
