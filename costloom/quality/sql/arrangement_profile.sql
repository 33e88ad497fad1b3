WITH counted AS (
    SELECT negotiation_arrangement, negotiated_type, NULL AS usable_rate FROM import_rate_file
    UNION ALL
    SELECT negotiation_arrangement, negotiated_type, negotiated_rates_max FROM clean_rates
)
SELECT
    negotiation_arrangement, negotiated_type,
    count(*) - count(usable_rate) AS rate_rows,
    count(usable_rate) AS usable_rows,
    min(usable_rate) AS lowest_rate,
    max(usable_rate) AS highest_rate
FROM counted
GROUP BY ALL
