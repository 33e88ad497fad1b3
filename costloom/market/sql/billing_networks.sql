WITH RECURSIVE billed AS (
    SELECT DISTINCT npi, tin_value FROM negotiated_rates SEMI JOIN provider_states USING (npi) WHERE tin_value != ''
),
bridges AS (
    SELECT DISTINCT one.tin_value AS here, other.tin_value AS there FROM billed AS one JOIN billed AS other USING (npi)
),
reachable AS (
    SELECT here AS tin_value, there FROM bridges
    UNION
    SELECT tin_value, bridges.there FROM reachable JOIN bridges ON bridges.here = reachable.there
),
networks AS (
    SELECT
        reachable.tin_value,
        min(npi) AS network_id,
        count(DISTINCT npi) AS network_providers,
        count(DISTINCT there) AS network_tins
    FROM reachable
    JOIN billed ON billed.tin_value = there
    GROUP BY ALL
)
SELECT DISTINCT * EXCLUDE (tin_value) FROM billed JOIN networks USING (tin_value)
