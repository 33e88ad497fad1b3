SELECT
    encounter_variation_code, side,
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'market' END AS level,
    state, city,
    count(*) AS providers,
    min(price) AS lowest,
    quantile_cont(price, 0.25) AS p25,
    quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75,
    max(price) AS highest
FROM provider_encounter_prices
GROUP BY encounter_variation_code, side, ROLLUP (state, city)
HAVING (grouping(state) = 1 OR state IS NOT NULL) AND (grouping(city) = 1 OR city IS NOT NULL)
