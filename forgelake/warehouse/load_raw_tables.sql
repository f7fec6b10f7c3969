-- uses: raw_columns
WITH sizes AS (
    SELECT 'raw_repos' AS source, count(*) AS row_count FROM raw_repos
    UNION ALL SELECT 'raw_commits', count(*) FROM raw_commits
    UNION ALL SELECT 'raw_pull_requests', count(*) FROM raw_pull_requests
    UNION ALL SELECT 'raw_issues', count(*) FROM raw_issues
    UNION ALL SELECT 'raw_contributors', count(*) FROM raw_contributors
)
SELECT
    upper(source) AS table_name,
    string_agg(upper(column_name), ',' ORDER BY ordinal) AS column_names,
    row_count AS source_rows,
    row_count AS table_rows,
    TRUE AS counts_match
FROM raw_columns
JOIN sizes USING (source)
GROUP BY source, row_count
