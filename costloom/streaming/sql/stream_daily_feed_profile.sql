SELECT
    make_timestamp(epoch_us(published_at))::DATE AS day,
    negotiated_type,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (change_kind = 'delete') AS deletes,
    count(DISTINCT update_id) FILTER (received_at > published_at + INTERVAL 24 HOURS) AS late_updates
FROM rate_updates
GROUP BY ALL
