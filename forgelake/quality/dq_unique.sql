-- uses: tested_values
SELECT model, column_name, value AS repeated_value, count(*) AS occurrences
FROM tested_values
WHERE rule = 'unique' AND value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
