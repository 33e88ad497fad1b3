SELECT DISTINCT npi_int AS npi, code
FROM provider_registry
UNPIVOT (code FOR taxonomy_column IN (COLUMNS('^healthcare_provider_taxonomy_code_')))
