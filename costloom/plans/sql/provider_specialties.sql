SELECT
    npi,
    list(code ORDER BY code) AS nucc_list,
    count(*)::INT AS nucc_cnt,
    list(DISTINCT classification ORDER BY classification NULLS LAST) AS specialty_list,
    list(DISTINCT display_name ORDER BY display_name NULLS LAST) AS display_list
FROM provider_taxonomy_codes
JOIN provider_taxonomy USING (code)
SEMI JOIN clean_rates USING (npi)
GROUP BY npi
