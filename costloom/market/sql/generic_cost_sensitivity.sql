WITH distances AS (
    SELECT *, abs(avg_without - avg) AS distance, max(abs(avg_without - avg)) OVER (PARTITION BY cost) AS largest
    FROM costs_without_tin
),
providers AS (SELECT cost, count(DISTINCT npi) AS providers FROM cost_evidence GROUP BY cost),
ranges AS (
    SELECT
        cost, min(avg) AS avg, providers, count(*) AS tins, bool_or(sole_source) AS sole_source,
        min(avg_without) AS avg_low, max(avg_without) AS avg_high,
        min(tin_value) FILTER (largest - distance <= 0.000001) AS top_tin
    FROM distances
    JOIN providers USING (cost)
    GROUP BY cost, providers
)
SELECT unnest(cost), * EXCLUDE (cost) FROM ranges
