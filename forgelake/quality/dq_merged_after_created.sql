-- uses: fct_pull_requests
SELECT pr_id, repo_id, pr_created_at, pr_merged_at
FROM fct_pull_requests
WHERE pr_merged_at < pr_created_at
