WITH members AS (
    SELECT state, billing_code, tin_value, npi, max(negotiated_rates_max) AS rate
    FROM usable_rates
    JOIN provider_states USING (npi)
    WHERE state IS NOT NULL AND tin_value IS NOT NULL AND billing_code IS NOT NULL
        AND list_contains(billing_code_modifier, '')
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY state, billing_code, tin_value)
            / count(*) OVER (PARTITION BY state, billing_code) AS share
    FROM members
)
SELECT
    state, billing_code,
    count(DISTINCT tin_value) AS tins,
    avg(share) AS concentration,
    first(tin_value ORDER BY share DESC, tin_value) AS top_tin,
    max(share) AS top_share,
    avg(rate) AS mean_rate
FROM shares
GROUP BY ALL
