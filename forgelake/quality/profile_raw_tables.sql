-- uses: raw_columns
WITH records AS (
    SELECT 'raw_repos' AS source, to_json(t) AS doc FROM raw_repos t
    UNION ALL SELECT 'raw_commits', to_json(t) FROM raw_commits t
    UNION ALL SELECT 'raw_pull_requests', to_json(t) FROM raw_pull_requests t
    UNION ALL SELECT 'raw_issues', to_json(t) FROM raw_issues t
    UNION ALL SELECT 'raw_contributors', to_json(t) FROM raw_contributors t
)
SELECT
    source AS table_name,
    column_name,
    ordinal::INT AS ordinal,
    count(doc) AS row_count,
    count(doc) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value)) FILTER (column_type = 'VARCHAR') AS max_length
FROM (SELECT *, doc ->> column_name AS value FROM raw_columns LEFT JOIN records USING (source))
GROUP BY ALL
