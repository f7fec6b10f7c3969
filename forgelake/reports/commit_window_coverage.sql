-- uses: current_commits
-- uses: recent_commits_per_repo
SELECT
    repo_id,
    count(*) AS commits,
    count(DISTINCT history.author_login) AS authors,
    count(recency_rank) AS window_commits,
    count(DISTINCT recent.author_login) AS window_authors,
    min(recent.committed_at) AS window_start,
    window_commits / count(*) AS commit_share
FROM current_commits AS history
LEFT JOIN recent_commits_per_repo AS recent USING (repo_id, sha)
GROUP BY repo_id
