SELECT
    struct_pack(
        *COLUMNS('^encounter_(type|code|name|variation)'), entity_type_code, aggregation_type,
        negotiation_arrangement, negotiated_type, service_codes
    ) AS cost,
    (encounter_group_code, priority, weight) AS own_group,
    count(*) AS repeats,
    min(avg) AS avg
FROM generic_group_costs
GROUP BY 1, 2
