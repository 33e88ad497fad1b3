WITH spreads AS (
    SELECT
        cost, min(avg) AS avg, count(*) AS tins, bool_or(sole_source) AS sole_source,
        sqrt(nullif(count(*) - 1, 0) * var_pop(avg_without)) AS spread
    FROM costs_without_tin
    GROUP BY cost
)
SELECT
    unnest(cost), avg, tins, sole_source,
    if(spread <= 0.000001, 0, spread) AS standard_error,
    CASE
        WHEN sole_source THEN 'unknown'
        WHEN standard_error / avg > 0.300001 THEN 'unreliable'
        ELSE 'reliable'
    END AS reliability
FROM spreads
