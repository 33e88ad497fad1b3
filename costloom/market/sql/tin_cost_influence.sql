SELECT
    tin_value,
    count(*) AS costs,
    count(*) FILTER (sole_source) AS sole_source_costs,
    count(*) FILTER (avg / avg_without > 1.050001) AS raised_costs,
    count(*) FILTER (avg / avg_without < 0.949999) AS lowered_costs,
    avg(avg / avg_without) AS mean_factor
FROM costs_without_tin
GROUP BY tin_value
