WITH judged AS (
    SELECT DISTINCT
        billing_code,
        CASE
            WHEN billing_code IN (
                SELECT service_code FROM specialty_code_map JOIN provider_taxonomy ON code = ltrim(specialty_code, ' ')
            ) THEN NULL
            WHEN billing_code IN (SELECT service_code FROM specialty_code_map) THEN 'unknown_specialty'
            WHEN upper(regexp_replace(billing_code, '\s', '', 'g'))
                IN (SELECT upper(regexp_replace(service_code, '\s', '', 'g')) FROM specialty_code_map)
                THEN 'misspelled_code'
            ELSE 'not_in_map'
        END AS reason
    FROM encounter_structure
    WHERE billing_code IS NOT NULL
)
SELECT billing_code, reason, count(negotiated_rates_max) AS rate_rows, count(DISTINCT npi) AS providers
FROM judged
LEFT JOIN clean_rates USING (billing_code)
WHERE reason IS NOT NULL
GROUP BY ALL
