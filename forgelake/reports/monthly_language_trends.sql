-- uses: current_repos AS raw_repos
-- uses: current_commits AS raw_commits
-- uses: fct_commits
WITH monthly AS (
    SELECT
        primary_language,
        commit_month,
        count(*) AS commits,
        count(DISTINCT repo_id) AS active_repos,
        count(DISTINCT author_login) AS authors
    FROM fct_commits
    WHERE primary_language IS NOT NULL AND commit_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    monthly.*,
    monthly.commits / sum(monthly.commits) OVER (PARTITION BY monthly.commit_month) AS commit_share,
    (monthly.commits - previous.commits) / previous.commits AS growth
FROM monthly
LEFT JOIN monthly AS previous
    ON previous.primary_language = monthly.primary_language
    AND previous.commit_month = monthly.commit_month - INTERVAL 1 MONTH
