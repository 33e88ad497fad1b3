WITH spelled AS (
    SELECT * REPLACE (
        translate(tin_value, '- ', '') AS tin_value,
        lower(trim(tin_type, ' ')) AS tin_type,
        lower(trim(billing_class, ' ')) AS billing_class,
        lower(trim(negotiation_arrangement, ' ')) AS negotiation_arrangement,
        lower(trim(negotiated_type, ' ')) AS negotiated_type,
        upper(trim(billing_code, ' ')) AS billing_code,
        upper(trim(billing_code_type, ' ')) AS billing_code_type,
        list_sort(list_distinct([upper(trim(code, ' ')) FOR code IN billing_code_modifier])) AS billing_code_modifier,
        list_sort(list_distinct([upper(trim(code, ' ')) FOR code IN service_codes])) AS service_codes
    )
    FROM negotiated_rates
),
commonest AS (
    SELECT billing_code, billing_code_type, first(name ORDER BY uses DESC, name) AS usual_name
    FROM (SELECT billing_code, billing_code_type, name, count(*) AS uses FROM spelled GROUP BY ALL)
    WHERE name IS NOT NULL
    GROUP BY ALL
),
repaired AS (
    SELECT spelled.* REPLACE (
        if(len(billing_code_modifier) > 0, billing_code_modifier, ['']) AS billing_code_modifier,
        coalesce(usual_name, name) AS name
    )
    FROM spelled
    LEFT JOIN commonest USING (billing_code, billing_code_type)
)
SELECT *, count(*) AS source_rows FROM repaired GROUP BY ALL
