SELECT
    npi, tin_value, billing_code, billing_code_modifier, billing_class, service_codes,
    negotiated_rates_max AS rate,
    median(rate) OVER peers AS peer_median,
    count(*) OVER peers AS peer_rows,
    if(rate > peer_median, 'high', 'low') AS direction
FROM usable_rates
WHERE billing_code IS NOT NULL
WINDOW peers AS (PARTITION BY billing_code, billing_code_modifier, billing_class)
QUALIFY peer_rows >= 10 AND rate NOT BETWEEN peer_median / 4 AND peer_median * 4
