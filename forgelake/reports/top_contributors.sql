-- uses: fct_commits
SELECT
    author_login,
    sum(commits)::BIGINT AS total_commits,
    count(*) AS repos_contributed_to,
    first(repo_id ORDER BY commits DESC, repo_id) AS top_repo_id,
    row_number() OVER (ORDER BY total_commits DESC, author_login) AS contributor_rank
FROM (SELECT author_login, repo_id, count(*) AS commits FROM fct_commits GROUP BY ALL)
WHERE author_login IS NOT NULL
GROUP BY author_login
QUALIFY contributor_rank <= 100
