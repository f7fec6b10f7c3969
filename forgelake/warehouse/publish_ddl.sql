-- uses: raw_columns
SELECT
    upper(source) AS table_name,
    ordinal::INT AS ordinal,
    upper(column_name) AS column_name,
    CASE
        WHEN column_type = 'BIGINT' THEN 'NUMBER(18,0)'
        WHEN column_type = 'INTEGER' THEN 'NUMBER(10,0)'
        WHEN column_type IN ('FLOAT', 'DOUBLE') THEN 'FLOAT'
        WHEN column_type = 'BOOLEAN' THEN 'BOOLEAN'
        WHEN column_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP_NTZ'
        ELSE 'VARCHAR'
    END AS warehouse_type
FROM raw_columns
