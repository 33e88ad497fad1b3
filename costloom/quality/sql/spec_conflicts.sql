WITH findings AS (
    SELECT
        encounter_variation_code,
        count(*) AS spec_rows,
        count(DISTINCT line) < count(*) AS repeated_row,
        count(DISTINCT (encounter_group_code, weight)) FILTER (encounter_group_code IS NOT NULL)
            > count(DISTINCT encounter_group_code) AS mixed_weight,
        count(DISTINCT (encounter_group_code, priority)) FILTER (encounter_group_code IS NOT NULL)
            > count(DISTINCT encounter_group_code) AS mixed_priority,
        count(DISTINCT (encounter_type, encounter_code, encounter_name, encounter_variation_name)) > 1
            AS several_names,
        count(DISTINCT [internal_service_code]) > 1 AS several_internal_codes,
        count(DISTINCT [min_cost, max_cost]) > 1 AS several_bounds,
        max(min_cost) > min(max_cost) AS inverted_bounds,
        count(encounter_group_code || billing_code || modifier) < count(*) AS missing_value,
        count(*) FILTER (submission_format IN ('Professional', 'Facility')) < count(*) AS unknown_format
    FROM encounter_structure AS line
    GROUP BY encounter_variation_code
)
SELECT encounter_variation_code, problem, spec_rows
FROM findings
UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (encounter_variation_code, spec_rows))))
WHERE found
