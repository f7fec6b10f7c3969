-- uses: repo_id_lookup
WITH changes AS (
    SELECT 'commits' AS entity, repo_id, committed_at AS changed_at, ingested_at FROM raw_commits
    UNION ALL SELECT 'pull_requests', repo_id, updated_at, ingested_at FROM raw_pull_requests
    UNION ALL SELECT 'issues', repo_id, updated_at, ingested_at FROM raw_issues
)
SELECT
    full_name,
    repo_id,
    entity,
    max(changed_at) FILTER (changed_at <= ingested_at) AS newest_change_at,
    greatest(newest_change_at - INTERVAL 14 DAY, TIMESTAMP '2024-01-01') AS since
FROM (SELECT *, unnest(['commits', 'pull_requests', 'issues']) AS entity FROM repo_id_lookup)
LEFT JOIN changes USING (repo_id, entity)
GROUP BY full_name, repo_id, entity
