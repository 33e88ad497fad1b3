WITH prices AS (
    SELECT *, count(*) OVER (PARTITION BY tin_value) AS list_size
    FROM (
        SELECT DISTINCT
            tin_value,
            struct_pack(billing_code, billing_code_modifier, service_codes, negotiated_rates_max)::JSON AS price
        FROM usable_rates
    )
)
SELECT
    one.tin_value AS tin_a,
    other.tin_value AS tin_b,
    count(*) AS shared_prices,
    count(*) / (max(one.list_size + other.list_size) - count(*)) AS similarity
FROM prices AS one
JOIN prices AS other USING (price)
WHERE one.tin_value < other.tin_value
GROUP BY 1, 2
HAVING similarity >= 0.5
