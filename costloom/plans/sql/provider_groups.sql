WITH lines AS (
    SELECT * EXCLUDE (npi), list(npi ORDER BY npi NULLS LAST) AS npis
    FROM (SELECT DISTINCT * FROM negotiated_rates)
    GROUP BY ALL
)
SELECT tin_type, tin_value, npis, count(*) AS price_lines FROM lines GROUP BY ALL
