SELECT
    tin_value,
    CASE
        WHEN (billing_code IN (SELECT billing_code FROM encounter_structure)) IS NOT TRUE THEN 'code_not_needed'
        WHEN (negotiation_arrangement = 'ffs') IS NOT TRUE THEN 'arrangement'
        WHEN (negotiated_type IN ('fee schedule', 'negotiated', 'derived')) IS NOT TRUE THEN 'negotiated_type'
        WHEN coalesce(billing_code_type, 'RC') = 'RC' THEN 'code_type'
        WHEN coalesce(isnan(negotiated_rates_max), true) THEN 'no_rate'
        WHEN negotiated_rates_max <= 0 THEN 'too_low'
        WHEN negotiated_rates_max >= 1000000 THEN 'too_high'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS rate_rows,
    count(*) FILTER (negotiated_rates_max IS DISTINCT FROM list_max(negotiated_rates_list)) AS list_mismatches
FROM negotiated_rates
GROUP BY 1, 2
