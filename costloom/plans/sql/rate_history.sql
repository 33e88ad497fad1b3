WITH moments AS (
    SELECT *, if(change_kind = 'delete', 'deleted', coalesce(negotiated_rates_max::VARCHAR, 'no rate')) AS state
    FROM keyed_rate_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY rate_key, published_at)
),
openings AS (
    SELECT * FROM moments QUALIFY state != lag(state, 1, 'none') OVER (PARTITION BY rate_key ORDER BY published_at)
)
SELECT
    update_id, npi, tin_value, billing_code, billing_code_modifier, service_codes,
    negotiation_arrangement, negotiated_type,
    negotiated_rates_max AS rate,
    published_at AS valid_from,
    lead(published_at) OVER (PARTITION BY rate_key ORDER BY published_at) AS valid_to
FROM openings
QUALIFY state != 'deleted'
