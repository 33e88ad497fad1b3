SELECT
    coalesce(prof_npi, facility_npi) AS npi,
    encounter_variation_code,
    if(prof_npi IS NOT NULL, 'professional', 'facility') AS side,
    nullif(upper(trim(coalesce(prof_state, facility_state), ' ')), '') AS state,
    nullif(upper(trim(coalesce(prof_city, facility_city), ' ')), '') AS city,
    round(min(list_sum([prof_med, facility_med, contributing_med])), 4) AS price,
    min(list_sum([prof_min, facility_min, contributing_min])) AS price_low,
    max(list_sum([prof_max, facility_max, contributing_max])) AS price_high
FROM linked_encounter_costs
GROUP BY ALL
