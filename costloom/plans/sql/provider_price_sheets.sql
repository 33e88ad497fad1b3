SELECT
    npi,
    CASE
        WHEN side = 'facility' THEN provider_organization_name
        WHEN last_name IS NOT NULL OR first_name IS NOT NULL THEN concat_ws(', ', last_name, first_name)
    END AS provider_name,
    side, state, city,
    count(*)::INT AS variations,
    list(
        struct_pack(variation := encounter_variation_code, price, price_low, price_high)
        ORDER BY encounter_variation_code
    ) AS prices
FROM provider_encounter_prices
JOIN provider_details USING (npi)
GROUP BY ALL
