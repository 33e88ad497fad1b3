SELECT encounter_variation_code, count(DISTINCT entity_type)::INT AS side_count
FROM covered_spec
WHERE encounter_variation_code IS NOT NULL
GROUP BY ALL
