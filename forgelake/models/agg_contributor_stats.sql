-- uses: fct_commits
-- uses: fct_pull_requests
-- uses: fct_issues
WITH items AS (
    SELECT
        author_login, repo_id,
        count(pr_id) AS prs, count(pr_merged_at) AS merges, count(issue_id) AS issues
    FROM (FROM fct_pull_requests UNION ALL BY NAME FROM fct_issues)
    GROUP BY ALL
)
SELECT
    author_login,
    repo_id,
    repo_full_name,
    count(*) AS total_commits,
    min(committed_at) AS first_commit_at,
    max(committed_at) AS latest_commit_at,
    max(committed_at)::DATE - min(committed_at)::DATE AS active_days,
    ifnull(prs, 0) AS total_prs,
    ifnull(merges, 0) AS merged_prs,
    ifnull(issues, 0) AS total_issues_opened
FROM fct_commits
LEFT JOIN items USING (author_login, repo_id)
WHERE author_login IS NOT NULL
GROUP BY ALL
