WITH entries AS (
    SELECT * FROM registry_updates
    UNION ALL BY NAME
    SELECT *, 'upsert' AS change_kind, '-infinity'::DATE AS changed_on FROM provider_registry
)
SELECT DISTINCT ON (update_id)
    update_id, rate.npi, published_at,
    CASE WHEN npi_int IS NULL THEN 'unknown' WHEN entry.change_kind = 'delete' THEN 'deleted' ELSE 'registered' END
        AS status,
    if(status = 'registered', entity_type_code, NULL) AS entity_type_code,
    if(status = 'registered', provider_business_practice_location_address_state_name, NULL) AS state,
    if(status = 'registered', healthcare_provider_taxonomy_code_1, NULL) AS taxonomy_code,
    change_id
FROM rate_updates AS rate
LEFT JOIN entries AS entry ON npi_int = rate.npi AND changed_on <= make_timestamp(epoch_us(published_at))::DATE
ORDER BY update_id, changed_on DESC, change_id DESC
