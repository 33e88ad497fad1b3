WITH sums AS (
    SELECT
        encounter_type, encounter_code, encounter_name, encounter_variation_code, encounter_variation_name,
        internal_code, encounter_group_code, npi, tin_value, entity_type_code, aggregation_type, weight,
        negotiation_arrangement, negotiated_type, service_codes,
        sum(max) AS max, sum(avg) AS avg, sum(med) AS med, sum(min) AS min,
        entity_type_code::INT AS entity_type, count(*) AS lines
    FROM provider_code_stats
    GROUP BY ALL
),
blocks AS (
    SELECT COLUMNS('^encounter_'), submission_format, entity_type, aggregation_type, count(*) AS lines
    FROM covered_spec
    GROUP BY ALL
)
SELECT * EXCLUDE (entity_type, lines)
FROM sums
JOIN provider_details USING (npi)
SEMI JOIN blocks
    USING (encounter_code, encounter_variation_code, encounter_group_code, entity_type, aggregation_type, lines)
