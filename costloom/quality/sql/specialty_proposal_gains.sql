WITH specialties AS (SELECT npi, unnest(nucc_list) AS specialty_code FROM provider_specialties),
lost AS (SELECT npi, billing_code FROM clean_rates ANTI JOIN specialty_matched_rates USING (npi, billing_code)),
proposals AS (SELECT specialty_code, billing_code, lift FROM mine_specialty_services WHERE NOT mapped),
regained AS (
    SELECT
        specialty_code, billing_code, npi,
        count(DISTINCT specialty_code) OVER (PARTITION BY npi, billing_code) AS remedies,
        npi NOT IN (SELECT npi FROM specialty_matched_rates) AS is_new
    FROM lost
    JOIN specialties USING (npi)
    JOIN proposals USING (specialty_code, billing_code)
)
SELECT
    specialty_code, billing_code, lift,
    count(npi) AS gained_rates,
    count(npi) FILTER (remedies = 1) AS exclusive_rates,
    count(DISTINCT npi) AS gaining_providers,
    count(DISTINCT npi) FILTER (is_new) AS new_providers
FROM proposals
LEFT JOIN regained USING (specialty_code, billing_code)
GROUP BY ALL
