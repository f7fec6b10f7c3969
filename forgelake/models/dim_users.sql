SELECT DISTINCT ON (author_login)
    author_login AS user_login,
    author_name AS user_name,
    author_email AS user_email,
    count(*) OVER login AS total_commits,
    count(DISTINCT repo_id) OVER login AS repos_contributed_to,
    min(committed_at) OVER login AS first_commit_at,
    max(committed_at) OVER login AS latest_commit_at
FROM raw_commits
WHERE author_login IS NOT NULL
WINDOW login AS (PARTITION BY author_login)
ORDER BY
    author_login,
    committed_at DESC NULLS FIRST,
    sha DESC,
    author_name DESC NULLS LAST,
    author_email DESC NULLS LAST
