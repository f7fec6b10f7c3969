-- uses: current_commits
SELECT
    repo_id,
    sha,
    author_login,
    committed_at,
    row_number() OVER (PARTITION BY repo_id ORDER BY committed_at DESC, sha) AS recency_rank
FROM current_commits
WHERE committed_at >= TIMESTAMP '2024-01-01'
QUALIFY recency_rank <= 500
