SELECT
    date_trunc('month', make_timestamp(epoch_us(published_at)))::DATE AS month,
    billing_class,
    count(*) AS updates,
    count(*) FILTER (negotiated_rates_max > base_rate) AS rises,
    count(*) FILTER (negotiated_rates_max < base_rate) AS falls,
    geomean(negotiated_rates_max / base_rate) AS price_index
FROM updates_with_base_rate
GROUP BY 1, 2
