-- uses: stg_repos
-- uses: fct_commits
-- uses: fct_pull_requests
SELECT
    primary_language,
    count(repo_id) AS total_repos,
    sum(stars)::BIGINT AS total_stars,
    sum(forks)::BIGINT AS total_forks,
    avg(stars) AS avg_stars_per_repo,
    count(commit_id) AS total_commits,
    count(DISTINCT author_login) AS unique_contributors,
    count(pr_id) AS total_prs,
    ifnull(avg(hours_to_merge), 0) AS avg_hours_to_merge
FROM (
    SELECT primary_language, repo_id, stars, forks FROM stg_repos
    UNION ALL BY NAME SELECT primary_language, commit_id, author_login FROM fct_commits
    UNION ALL BY NAME SELECT primary_language, pr_id, hours_to_merge FROM fct_pull_requests
)
WHERE primary_language IS NOT NULL
GROUP BY ALL
