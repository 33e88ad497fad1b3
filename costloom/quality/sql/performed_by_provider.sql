SELECT DISTINCT npi, code AS specialty_code, ltrim(service_code, ' ') AS billing_code
FROM provider_taxonomy_codes
JOIN specialty_code_map ON code = ltrim(specialty_code_map.specialty_code, ' ')
