WITH lists AS (
    SELECT
        npi, tin_value,
        list_sort(list(DISTINCT (billing_code, billing_code_modifier, service_codes, negotiated_rates_max))) AS prices
    FROM usable_rates
    WHERE npi IS NOT NULL AND tin_value IS NOT NULL
    GROUP BY npi, tin_value
)
SELECT
    npi, tin_value,
    first_value(npi) OVER (same ORDER BY npi, tin_value) AS lead_npi,
    first_value(tin_value) OVER (same ORDER BY npi, tin_value) AS lead_tin,
    count(*) OVER same AS holders,
    len(prices) AS list_size
FROM lists
WINDOW same AS (PARTITION BY prices)
QUALIFY holders > 1
