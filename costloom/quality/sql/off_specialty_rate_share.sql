SELECT
    tin_value,
    count(DISTINCT npi) AS providers,
    count(*) AS rate_rows,
    count(*) - count(performs) AS off_specialty_rows,
    (count(*) - count(performs)) / count(*) AS share
FROM usable_rates
LEFT JOIN (SELECT DISTINCT npi, billing_code, true AS performs FROM performed_by_provider) USING (npi, billing_code)
WHERE npi IN (SELECT npi_int FROM provider_registry)
    AND billing_code IN (SELECT ltrim(service_code, ' ') FROM specialty_code_map)
GROUP BY tin_value
