SELECT 'covered_spec' AS table_name, count(*) AS row_count FROM covered_spec
UNION ALL SELECT 'generic_variation_costs', count(*) FROM generic_variation_costs
UNION ALL SELECT 'provider_variation_costs', count(*) FROM provider_variation_costs
UNION ALL SELECT 'contributing_rollup', count(*) FROM contributing_rollup
UNION ALL SELECT 'linked_encounter_costs', count(*) FROM linked_encounter_costs
