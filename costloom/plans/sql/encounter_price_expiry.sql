WITH dated AS (
    SELECT
        npi, tin_value, encounter_variation_code, billing_code, modifier,
        struct_pack(
            *COLUMNS('^encounter_'), internal_code, npi, tin_value, entity_type_code, aggregation_type, weight,
            negotiation_arrangement, negotiated_type, service_codes
        ) AS own_group,
        if(
            regexp_full_match(expiration_date, '\d{4}-\d\d-\d\d') AND expiration_date >= '0001',
            try_cast(expiration_date AS DATE), NULL
        ) AS last_day
    FROM prepare_encounter_rates
),
complete AS (
    SELECT struct_pack(
        *COLUMNS('^encounter_'), internal_code, npi, tin_value, entity_type_code, aggregation_type, weight,
        negotiation_arrangement, negotiated_type, service_codes
    ) AS own_group
    FROM provider_group_costs
),
pairs AS (
    SELECT *, max(coalesce(last_day, DATE '9999-12-31'))
        OVER (PARTITION BY own_group, billing_code, modifier) AS pair_end
    FROM dated
    SEMI JOIN complete USING (own_group)
)
SELECT
    npi, tin_value, encounter_variation_code,
    nullif(min(last_day), DATE '9999-12-31') AS first_expiry,
    nullif(max(group_end), DATE '9999-12-31') AS priced_until,
    bool_or(last_day IS NULL) AS has_undated
FROM (SELECT *, min(pair_end) OVER (PARTITION BY own_group) AS group_end FROM pairs)
GROUP BY npi, tin_value, encounter_variation_code
