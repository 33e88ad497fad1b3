SELECT rate.*, entry.entity_type_code, details.* EXCLUDE (npi)
FROM clean_rates AS rate
JOIN provider_registry AS entry ON entry.npi_int = rate.npi
JOIN provider_details AS details ON details.npi = rate.npi
