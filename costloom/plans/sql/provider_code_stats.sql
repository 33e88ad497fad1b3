WITH costs AS (
    SELECT
        encounter_type, encounter_code, encounter_name, encounter_variation_code, encounter_variation_name,
        internal_code, encounter_group_code, npi, tin_value, tin_type, billing_code_type, billing_code, modifier,
        entity_type_code, aggregation_type, priority, weight,
        negotiation_arrangement, negotiated_type, service_codes,
        max(negotiated_rates_max) AS max,
        avg(negotiated_rates_max) AS avg,
        median(negotiated_rates_max) AS med,
        min(negotiated_rates_max) AS min
    FROM prepare_encounter_rates
    GROUP BY ALL
)
SELECT * FROM costs JOIN provider_details USING (npi)
