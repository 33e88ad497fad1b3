SELECT
    billing_code, billing_code_type, name,
    count(*) AS rate_rows,
    count(DISTINCT npi) AS providers,
    row_number() OVER (PARTITION BY billing_code ORDER BY count(*) DESC, billing_code_type, name NULLS LAST) = 1
        AS is_main
FROM usable_rates
WHERE billing_code IS NOT NULL
GROUP BY billing_code, billing_code_type, name
QUALIFY count(*) OVER (PARTITION BY billing_code) > 1
