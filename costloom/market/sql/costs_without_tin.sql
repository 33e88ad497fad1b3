WITH means AS (
    SELECT
        cost, left_out, own_group, repeats, code,
        avg(rate) AS mean,
        avg(rate) FILTER (tin_value IS DISTINCT FROM left_out) AS mean_without
    FROM cost_evidence
    JOIN (SELECT DISTINCT cost, tin_value AS left_out FROM cost_evidence) USING (cost)
    GROUP BY ALL
),
sums AS (
    SELECT
        cost, left_out, own_group, repeats,
        sum(mean) AS total,
        sum(coalesce(mean_without, mean)) AS total_without,
        bool_or(mean_without IS NULL) AS sole_source
    FROM means
    GROUP BY ALL
)
SELECT
    cost, left_out AS tin_value,
    sum(repeats * total) / sum(repeats) AS avg,
    sum(repeats * total_without) / sum(repeats) AS avg_without,
    bool_or(sole_source) AS sole_source
FROM sums
GROUP BY ALL
