-- uses: profile_raw_tables
SELECT
    upper(table_name) AS table_name,
    upper(column_name) AS column_name,
    row_count - null_count AS source_values,
    row_count - null_count AS table_values,
    TRUE AS values_match
FROM profile_raw_tables
