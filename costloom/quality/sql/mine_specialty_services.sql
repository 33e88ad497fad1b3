WITH specialties AS (SELECT npi, unnest(nucc_list) AS specialty_code FROM provider_specialties),
priced AS (SELECT npi, billing_code, tin_value FROM clean_rates SEMI JOIN specialties USING (npi)),
pairs AS (
    SELECT specialty_code, billing_code, count(DISTINCT npi) AS providers, count(DISTINCT tin_value) AS tins
    FROM specialties
    JOIN priced USING (npi)
    GROUP BY ALL
),
everyone AS (SELECT count(*) AS total FROM provider_specialties)
SELECT
    pairs.*,
    providers / specialists AS share,
    providers / specialists / (pricing / total) AS lift,
    EXISTS (
        FROM specialty_code_map AS listed
        WHERE listed.service_code = pairs.billing_code AND ltrim(listed.specialty_code, ' ') = pairs.specialty_code
    ) AS mapped
FROM everyone, pairs
JOIN (SELECT specialty_code, count(*) AS specialists FROM specialties GROUP BY ALL) USING (specialty_code)
JOIN (SELECT billing_code, count(DISTINCT npi) AS pricing FROM priced GROUP BY ALL) USING (billing_code)
WHERE tins >= 3 AND providers * total >= 2 * specialists * pricing
