SELECT
    coalesce(earlier.npi, later.npi) AS npi,
    coalesce(earlier.encounter_variation_code, later.encounter_variation_code) AS encounter_variation_code,
    coalesce(earlier.side, later.side) AS side,
    earlier.price AS old_price,
    later.price AS new_price,
    CASE
        WHEN old_price IS NULL THEN 'added'
        WHEN new_price IS NULL THEN 'removed'
        WHEN new_price > old_price THEN 'raised'
        WHEN new_price < old_price THEN 'lowered'
        ELSE 'same'
    END AS change,
    round(later.own - earlier.own, 6) AS own_change,
    round(later.market - earlier.market, 6) AS market_change,
    round(later.contributing - earlier.contributing, 6) AS contributing_change
FROM lowest_price_parts AS earlier
FULL JOIN "lowest_price_parts@updated_rates" AS later
    ON earlier.npi = later.npi AND earlier.side = later.side
    AND earlier.encounter_variation_code IS NOT DISTINCT FROM later.encounter_variation_code
