SELECT npi_int AS npi, nullif(upper(trim(provider_business_practice_location_address_state_name, ' ')), '') AS state
FROM provider_registry
