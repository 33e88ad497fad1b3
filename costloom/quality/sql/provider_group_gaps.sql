WITH offers AS (
    SELECT
        npi, tin_value, service_codes, encounter_variation_code, encounter_group_code, entity_type_code,
        aggregation_type, entity_type_code::INT AS entity_type, list(DISTINCT [billing_code, modifier]) AS has
    FROM prepare_encounter_rates
    GROUP BY ALL
),
needs AS (
    SELECT
        encounter_variation_code, encounter_group_code, aggregation_type, entity_type,
        list(DISTINCT [billing_code, modifier]) AS wants
    FROM covered_spec
    GROUP BY ALL
),
wanted AS (
    SELECT *, unnest(wants) AS pair
    FROM offers
    JOIN needs USING (encounter_variation_code, encounter_group_code, aggregation_type, entity_type)
)
SELECT
    * EXCLUDE (entity_type, has, wants, pair),
    pair[1] AS billing_code, pair[2] AS modifier, len(wants)::INT AS needed, len(has)::INT AS priced
FROM wanted
WHERE NOT list_contains(has, pair)
