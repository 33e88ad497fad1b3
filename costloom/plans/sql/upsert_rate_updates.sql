SELECT * EXCLUDE (rate_key) FROM keyed_rates ANTI JOIN last_rate_updates USING (rate_key)
UNION ALL BY NAME
SELECT * EXCLUDE (rate_key, published_at, received_at, change_kind)
FROM last_rate_updates
WHERE change_kind != 'delete'
