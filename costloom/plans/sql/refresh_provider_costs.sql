WITH versions AS (
    SELECT *, false AS is_new FROM provider_variation_costs
    UNION ALL
    SELECT *, true FROM "provider_variation_costs@updated_inputs"
),
paired AS (
    SELECT
        encounter_type, encounter_code, encounter_name, encounter_variation_code, encounter_variation_name,
        internal_code, npi, tin_value, entity_type_code, aggregation_type,
        negotiation_arrangement, negotiated_type, service_codes,
        any_value([max, avg, w_avg, med, min]) FILTER (NOT is_new) AS earlier,
        any_value([max, avg, w_avg, med, min]) FILTER (is_new) AS later
    FROM versions
    GROUP BY ALL
)
SELECT
    * EXCLUDE (earlier, later),
    later[1] AS max, later[2] AS avg, later[3] AS w_avg, later[4] AS med, later[5] AS min,
    CASE
        WHEN earlier IS NULL THEN 'added'
        WHEN later IS NULL THEN 'removed'
        WHEN list_bool_or([
            abs(later[i] - earlier[i]) > 0.000001 OR (later[i] IS NULL) != (earlier[i] IS NULL) FOR i IN range(1, 6)
        ]) THEN 'changed'
        ELSE 'same'
    END AS change
FROM paired
