SELECT * EXCLUDE (update_id) FROM upsert_rate_updates
