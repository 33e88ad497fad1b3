WITH alternatives AS (
    SELECT * REPLACE (if(from_max, max, avg) AS avg, if(from_max, max, med) AS med, if(from_max, max, min) AS min)
    FROM (SELECT *, (SELECT provider_costs_from_max FROM rule_values) AS from_max FROM provider_group_costs)
),
costs AS (
    SELECT
        encounter_type, encounter_code, encounter_name, encounter_variation_code, encounter_variation_name,
        internal_code, npi, tin_value, entity_type_code, aggregation_type,
        negotiation_arrangement, negotiated_type, service_codes,
        max(max) AS max,
        avg(avg) AS avg,
        sum(avg * weight) / nullif(sum(weight), 0) AS w_avg,
        median(med) AS med,
        min(min) AS min
    FROM alternatives
    GROUP BY ALL
)
SELECT * FROM costs JOIN provider_details USING (npi)
