SELECT
    *,
    date_diff('hour', last_ingested_at, TIMESTAMP '2025-06-30 12:00:00') AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END
        AS status
FROM (
    SELECT 'raw_repos' AS table_name, max(ingested_at) AS last_ingested_at FROM raw_repos
    UNION ALL SELECT 'raw_commits', max(ingested_at) FROM raw_commits
    UNION ALL SELECT 'raw_pull_requests', max(ingested_at) FROM raw_pull_requests
    UNION ALL SELECT 'raw_issues', max(ingested_at) FROM raw_issues
    UNION ALL SELECT 'raw_contributors', max(ingested_at) FROM raw_contributors
)
