WITH RECURSIVE passes AS (
    SELECT billing_code, billing_class, 0 AS rounds, list(negotiated_rates_max) AS kept, count(*) AS total
    FROM usable_rates
    WHERE billing_code IS NOT NULL AND list_contains(billing_code_modifier, '')
    GROUP BY billing_code, billing_class
    UNION ALL
    SELECT billing_code, billing_class, rounds + 1, near, total
    FROM (
        SELECT *, [rate FOR rate IN kept IF abs(rate - mean) <= 3 * deviation + 0.001] AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    )
    WHERE len(near) < len(kept)
)
SELECT
    billing_code, billing_class, rounds,
    len(kept) AS kept_rows,
    total - len(kept) AS removed_rows,
    list_min(kept) AS lowest_rate,
    list_max(kept) AS highest_rate,
    list_avg(kept) AS mean_rate
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY billing_code, billing_class)
