WITH bounds AS (
    SELECT encounter_code, encounter_variation_code, min(max_cost) AS cost_cap, max(min_cost) AS cost_floor
    FROM covered_spec
    WHERE (SELECT clamp_generic_costs FROM rule_values)
    GROUP BY ALL
)
SELECT costs.* REPLACE (
    greatest(least(max, cost_cap), cost_floor) AS max,
    greatest(least(avg, cost_cap), cost_floor) AS avg,
    if(w_avg IS NULL, NULL, greatest(least(w_avg, cost_cap), cost_floor)) AS w_avg,
    greatest(least(med, cost_cap), cost_floor) AS med,
    greatest(least(min, cost_cap), cost_floor) AS min
)
FROM generic_variation_costs AS costs
LEFT JOIN bounds USING (encounter_code, encounter_variation_code)
