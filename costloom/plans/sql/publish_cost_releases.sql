SELECT
    'opening' AS release, table_name, 'superseded' AS status, row_count,
    'releases/000001/' || table_name || '-1' AS location
FROM released_tables
UNION ALL
SELECT 'updated', table_name, 'current', row_count, table_name FROM "released_tables@updated_rates"
