WITH keyed AS (
    SELECT
        struct_pack(
            *COLUMNS('^encounter_(type|code|name|variation)'), entity_type_code, aggregation_type,
            negotiation_arrangement, negotiated_type, service_codes
        ) AS cost,
        (encounter_group_code, priority, weight) AS own_group,
        (billing_code_type, billing_code, modifier, name) AS code,
        npi, tin_value, negotiated_rates_max AS rate
    FROM prepare_encounter_rates
)
SELECT keyed.*, repeats FROM keyed JOIN cost_groups USING (cost, own_group)
