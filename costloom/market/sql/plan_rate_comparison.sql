WITH pairs AS (
    SELECT file_name, billing_code, max(other.negotiated_rates_max) / max(own.negotiated_rates_max) AS ratio
    FROM "usable_rates@other_plans" AS other
    JOIN usable_rates AS own USING (npi, tin_value, billing_code)
    WHERE list_contains(other.billing_code_modifier, '') AND list_contains(own.billing_code_modifier, '')
    GROUP BY file_name, npi, tin_value, billing_code
)
SELECT
    file_name, billing_code,
    count(*) AS pairs, count(*) FILTER (ratio > 1) AS dearer_pairs, geomean(ratio) AS price_index
FROM pairs
GROUP BY ALL
