-- uses: tested_values
SELECT model, column_name, value AS bad_value, count(*) AS occurrences
FROM tested_values
WHERE rule = 'accepted_values' AND CASE column_name
    WHEN 'pr_size' THEN value NOT IN ('small', 'medium', 'large')
    WHEN 'discussion_level'
        THEN value NOT IN ('no discussion', 'light discussion', 'heavy discussion')
    ELSE value NOT IN ('open', 'closed')
END
GROUP BY ALL
