-- uses: current_pull_requests
SELECT model, repo_id, count(*) AS orphan_rows
FROM (
    SELECT 'fct_commits' AS model, repo_id FROM raw_commits
    UNION ALL SELECT 'fct_pull_requests', repo_id FROM current_pull_requests
    UNION ALL SELECT 'fct_issues', repo_id FROM raw_issues
)
WHERE repo_id NOT IN (SELECT repo_id FROM raw_repos)
GROUP BY ALL
