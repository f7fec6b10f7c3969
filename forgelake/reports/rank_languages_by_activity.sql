-- uses: fct_commits
-- uses: fct_pull_requests
-- uses: fct_issues
WITH languages AS (
    SELECT
        primary_language,
        count(commit_id) AS total_commits,
        count(pr_id) AS total_prs,
        count(issue_id) AS total_issues,
        count(DISTINCT author_login) AS participants,
        total_commits + total_prs + total_issues AS activity
    FROM (
        SELECT language AS primary_language FROM raw_repos
        UNION ALL BY NAME FROM fct_commits
        UNION ALL BY NAME FROM fct_pull_requests
        UNION ALL BY NAME FROM fct_issues
    )
    WHERE primary_language IS NOT NULL
    GROUP BY primary_language
)
SELECT
    * EXCLUDE (activity),
    activity / nullif(sum(activity) OVER (), 0) AS activity_share,
    rank() OVER (ORDER BY activity DESC) AS activity_rank
FROM languages
