SELECT * FROM provider_registry ANTI JOIN registry_updates USING (npi_int)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_kind)
FROM registry_updates
QUALIFY change_kind != 'delete'
    AND row_number() OVER (PARTITION BY npi_int ORDER BY changed_on DESC, change_id DESC) = 1
