SELECT DISTINCT ON (rate_key) * FROM keyed_rate_updates ORDER BY rate_key, published_at DESC, update_id DESC
