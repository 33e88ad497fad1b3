WITH asked AS (SELECT code_type, count(DISTINCT billing_code) AS codes FROM encounter_structure GROUP BY ALL),
delivered AS (
    SELECT billing_code_type, count(*) AS rates, count(DISTINCT billing_code) AS codes
    FROM import_rate_file
    GROUP BY ALL
)
SELECT
    coalesce(code_type, billing_code_type) AS code_type,
    coalesce(asked.codes, 0) AS spec_codes,
    coalesce(rates, 0) AS rate_rows,
    coalesce(delivered.codes, 0) AS rate_codes
FROM asked
FULL JOIN delivered ON code_type IS NOT DISTINCT FROM billing_code_type
