WITH versions AS (
    SELECT * RENAME (avg AS old_avg, med AS old_med) FROM generic_variation_costs
    UNION ALL BY NAME
    SELECT * RENAME (avg AS new_avg, med AS new_med) FROM "generic_variation_costs@updated_rates"
),
paired AS (
    SELECT
        encounter_type, encounter_code, encounter_name, encounter_variation_code, encounter_variation_name,
        entity_type_code, aggregation_type, negotiation_arrangement, negotiated_type, service_codes,
        max(COLUMNS('^(old|new)_'))
    FROM versions
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN old_avg IS NULL THEN 'added'
        WHEN new_avg IS NULL THEN 'removed'
        WHEN greatest(abs(new_avg - old_avg), abs(new_med - old_med)) > 0.000001 THEN 'changed'
        ELSE 'same'
    END AS change
FROM paired
