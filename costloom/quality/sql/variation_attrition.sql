WITH grouped AS (
    SELECT encounter_variation_code, encounter_group_code, 1 AS stage FROM encounter_structure
    UNION SELECT encounter_variation_code, encounter_group_code, 2 FROM covered_spec
    UNION SELECT encounter_variation_code, encounter_group_code, 3 FROM generic_code_stats
    UNION SELECT encounter_variation_code, encounter_group_code, 4 FROM generic_group_costs
    UNION SELECT encounter_variation_code, NULL, 5 FROM complete_generic_variations
)
SELECT
    encounter_variation_code,
    count(*) FILTER (stage = 1) AS specified_groups,
    count(*) FILTER (stage = 2) AS covered_groups,
    count(*) FILTER (stage = 3) AS rated_groups,
    count(*) FILTER (stage = 4) AS priced_groups,
    ['covered_spec', 'generic_code_stats', 'generic_group_costs', 'complete_generic_variations'][max(stage)] AS lost_at
FROM grouped
WHERE encounter_variation_code IS NOT NULL
GROUP BY encounter_variation_code
