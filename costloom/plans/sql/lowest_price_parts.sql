SELECT
    coalesce(prof_npi, facility_npi) AS npi,
    encounter_variation_code,
    if(prof_npi IS NULL, 'facility', 'professional') AS side,
    round(list_sum([prof_med, facility_med, contributing_med, 0]), 6) AS price,
    round(coalesce(if(prof_npi IS NULL, facility_med, prof_med), 0), 6) AS own,
    round(coalesce(if(prof_npi IS NULL, prof_med, facility_med), 0), 6) AS market,
    round(coalesce(contributing_med, 0), 6) AS contributing
FROM linked_encounter_costs
QUALIFY row_number() OVER (PARTITION BY npi, encounter_variation_code, side ORDER BY price, own, market) = 1
