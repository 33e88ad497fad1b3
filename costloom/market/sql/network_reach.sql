SELECT
    state, classification,
    count(DISTINCT npi) AS providers,
    count(DISTINCT priced_npi) AS priced_providers,
    count(DISTINCT priced_npi) / count(DISTINCT npi) AS share
FROM provider_taxonomy_codes
JOIN provider_taxonomy USING (code)
JOIN provider_states USING (npi)
LEFT JOIN (SELECT DISTINCT npi AS priced_npi FROM usable_rates) ON priced_npi = npi
WHERE classification IS NOT NULL
GROUP BY state, classification
