SELECT
    encounter_variation_code, side, state, city,
    (row_number() OVER (market ORDER BY price, npi))::INT AS price_rank,
    npi, price,
    count(*) OVER market AS market_providers,
    median(price) OVER market AS market_median
FROM provider_encounter_prices
WHERE state IS NOT NULL AND city IS NOT NULL
WINDOW market AS (PARTITION BY encounter_variation_code, side, state, city)
QUALIFY price_rank <= 5
