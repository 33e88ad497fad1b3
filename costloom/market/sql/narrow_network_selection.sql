WITH RECURSIVE offers AS (
    SELECT DISTINCT state, tin_value, billing_code
    FROM clean_rates
    JOIN provider_states USING (npi)
    WHERE state IS NOT NULL AND tin_value IS NOT NULL
),
picks AS (
    SELECT DISTINCT state, 0 AS pick, '' AS tin_value, 0::BIGINT AS new_codes, []::VARCHAR[] AS covered FROM offers
    UNION ALL
    SELECT state, pick + 1, offers.tin_value, count(*), covered || list(billing_code)
    FROM picks
    JOIN offers USING (state)
    WHERE NOT list_contains(covered, billing_code)
    GROUP BY state, pick, covered, offers.tin_value
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, offers.tin_value) = 1
)
SELECT * EXCLUDE (covered), len(covered) AS covered_codes FROM picks WHERE pick > 0
