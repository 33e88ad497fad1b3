WITH settings AS (
    SELECT
        npi, tin_value, billing_code,
        max(negotiated_rates_max) FILTER (list_intersect(service_codes, ['11', '22']) = ['11']) AS office,
        max(negotiated_rates_max) FILTER (list_intersect(service_codes, ['11', '22']) = ['22']) AS hospital
    FROM usable_rates
    WHERE npi IS NOT NULL AND tin_value IS NOT NULL AND billing_code IS NOT NULL
        AND list_contains(billing_code_modifier, '')
    GROUP BY ALL
)
SELECT
    billing_code,
    count(*) AS pairs,
    count(*) FILTER (hospital > office) AS dearer_pairs,
    median(hospital / office) AS median_ratio
FROM settings
WHERE office IS NOT NULL AND hospital IS NOT NULL
GROUP BY ALL
