-- uses: agg_repo_activity
SELECT
    repo_id,
    repo_full_name,
    total_commits,
    unique_commit_authors,
    last_commit_at,
    row_number() OVER (ORDER BY total_commits DESC, repo_id, repo_full_name) AS activity_rank
FROM agg_repo_activity
