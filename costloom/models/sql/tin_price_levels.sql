WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, tin_value, billing_code, avg(ln(negotiated_rates_max)) AS log_rate, 0::DOUBLE AS tin_effect
    FROM usable_rates
    WHERE tin_value IS NOT NULL AND billing_code IS NOT NULL AND list_contains(billing_code_modifier, '')
    GROUP BY tin_value, billing_code
    UNION ALL
    SELECT sweep + 1, tin_value, billing_code, log_rate, avg(log_rate - code_effect) OVER (PARTITION BY tin_value)
    FROM (SELECT *, avg(log_rate - tin_effect) OVER (PARTITION BY billing_code) AS code_effect FROM sweeps)
    WHERE sweep < 10
)
SELECT tin_value, exp(max(tin_effect)) AS price_level, count(*) AS codes FROM sweeps WHERE sweep = 10 GROUP BY ALL
