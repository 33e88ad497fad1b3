SELECT npi_int AS npi, COLUMNS('^(provider_.*|last_name|first_name)$')
FROM provider_registry
