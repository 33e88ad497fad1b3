-- Covers payloads that are cut off or lack fields; mistyped ones are left to the tests' own examples.
WITH parsed AS (
    SELECT file_name, doc_kind, unnest(json_transform(try_cast(payload AS JSON), '{
        "provider_group_id": "BIGINT",
        "provider_groups": [{"npi": ["BIGINT"], "tin": {"type": "VARCHAR", "value": "VARCHAR"}}],
        "negotiation_arrangement": "VARCHAR", "name": "VARCHAR", "description": "VARCHAR",
        "billing_code": "VARCHAR", "billing_code_type": "VARCHAR", "billing_code_type_version": "VARCHAR",
        "negotiated_rates": [{
            "provider_references": ["BIGINT"],
            "provider_groups": [{"npi": ["BIGINT"], "tin": {"type": "VARCHAR", "value": "VARCHAR"}}],
            "negotiated_prices": [{
                "negotiated_type": "VARCHAR", "negotiated_rate": "DOUBLE", "expiration_date": "VARCHAR",
                "billing_class": "VARCHAR", "service_code": ["VARCHAR"], "billing_code_modifier": ["VARCHAR"]
            }]
        }]
    }'))
    FROM rate_documents
),
entries AS (
    SELECT * EXCLUDE (provider_group_id, provider_groups, negotiated_rates), unnest(negotiated_rates) AS entry
    FROM parsed
    WHERE doc_kind = 'in_network'
),
parties AS (
    SELECT *, unnest(entry.provider_groups) AS party FROM entries
    UNION ALL
    SELECT entries.*, unnest(defined.provider_groups)
    FROM entries
    JOIN parsed AS defined USING (file_name)
    WHERE defined.doc_kind = 'provider_reference'
        AND list_contains(entry.provider_references, defined.provider_group_id)
),
prices AS (
    SELECT *, unnest(entry.negotiated_prices) AS price FROM (SELECT *, unnest(party.npi) AS npi FROM parties)
)
SELECT
    file_name, npi, party.tin.value AS tin_value, party.tin.type AS tin_type, price.billing_class,
    billing_code, billing_code_type, billing_code_type_version,
    if(len(price.billing_code_modifier) > 0, price.billing_code_modifier, ['']) AS billing_code_modifier,
    price.service_code AS service_codes, negotiation_arrangement, price.negotiated_type,
    list_sort(list(DISTINCT price.negotiated_rate)) AS negotiated_rates_list,
    max(price.negotiated_rate) AS negotiated_rates_max,
    min(price.negotiated_rate) AS negotiated_rates_min,
    name, description, price.expiration_date
FROM prices
WHERE price.negotiated_rate IS NOT NULL
GROUP BY ALL
