-- uses: tested_values
SELECT model, column_name, record_key, count(*) AS failing_rows
FROM tested_values
WHERE rule = 'not_null' AND record_key IS NOT NULL AND value IS NULL
GROUP BY ALL
