WITH judged AS (
    SELECT
        *,
        CASE
            WHEN npi NOT IN (SELECT npi_int FROM provider_registry) THEN 'not_registered'
            WHEN npi NOT IN (SELECT npi_int FROM provider_registry WHERE entity_type_code IN ('1', '2'))
                THEN 'no_entity_type'
            WHEN npi NOT IN (SELECT npi FROM provider_taxonomy_codes JOIN provider_taxonomy USING (code))
                THEN 'no_specialty'
        END AS reason
    FROM usable_rates
    WHERE npi IS NOT NULL
)
SELECT npi, reason, count(*) AS rate_rows, count(DISTINCT billing_code) AS codes, count(DISTINCT tin_value) AS tins
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
