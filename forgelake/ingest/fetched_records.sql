-- All fetched records. `doc` is the payload if that is a complete JSON object.
SELECT
    *,
    CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
FROM (
    SELECT 'repos' AS entity, * FROM api_repos
    UNION ALL SELECT 'commits', * FROM api_commits
    UNION ALL SELECT 'pull_requests', * FROM api_pull_requests
    UNION ALL SELECT 'issues', * FROM api_issues
    UNION ALL SELECT 'contributors', * FROM api_contributors
)
