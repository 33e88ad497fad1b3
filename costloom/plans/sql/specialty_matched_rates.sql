WITH performed AS (
    SELECT
        if((SELECT trim_map_billing_codes FROM rule_values), ltrim(service_code, ' '), service_code)
            AS billing_code,
        specialty_code,
        name AS specialty_name
    FROM specialty_code_map
)
SELECT DISTINCT *
FROM merged_rates
JOIN performed USING (billing_code)
WHERE list_contains(nucc_list, ltrim(specialty_code, ' '))
