SELECT
    billing_code, modifier, billing_class,
    count(*) AS rate_rows,
    count(DISTINCT npi) AS providers,
    quantile_cont(negotiated_rates_max, 0.05) AS p05,
    quantile_cont(negotiated_rates_max, 0.25) AS p25,
    quantile_cont(negotiated_rates_max, 0.5) AS p50,
    quantile_cont(negotiated_rates_max, 0.75) AS p75,
    quantile_cont(negotiated_rates_max, 0.95) AS p95
FROM (SELECT *, unnest(list_distinct(billing_code_modifier)) AS modifier FROM usable_rates)
WHERE billing_code IS NOT NULL AND modifier IS NOT NULL
GROUP BY ALL
