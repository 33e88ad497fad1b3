WITH pairs AS (
    SELECT
        npi, tin_value,
        med / max(med) FILTER (npi IS NULL) OVER (
            PARTITION BY
                encounter_type, encounter_code, encounter_name, encounter_variation_code, encounter_variation_name,
                entity_type_code, aggregation_type, negotiation_arrangement, negotiated_type, service_codes
        ) AS ratio
    FROM (SELECT * FROM provider_variation_costs UNION ALL BY NAME SELECT * FROM generic_variation_costs)
)
SELECT
    npi, tin_value,
    count(*) AS pairs, geomean(ratio) AS price_index, min(ratio) AS lowest_ratio, max(ratio) AS highest_ratio
FROM pairs
WHERE npi IS NOT NULL AND ratio IS NOT NULL
GROUP BY npi, tin_value
