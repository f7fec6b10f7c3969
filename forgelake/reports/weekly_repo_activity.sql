-- uses: current_commits
-- uses: current_pull_requests
-- uses: current_issues
WITH events AS (
    SELECT repo_id, 'commit' AS event, committed_at AS moment, author_login FROM current_commits
    UNION ALL SELECT repo_id, 'proposed', created_at, NULL FROM current_pull_requests
    UNION ALL SELECT repo_id, 'merged', merged_at, NULL FROM current_pull_requests
    UNION ALL SELECT repo_id, 'reported', created_at, NULL FROM current_issues
    UNION ALL SELECT repo_id, 'closed', closed_at, NULL FROM current_issues
)
SELECT
    repo_id,
    week_start,
    count(*) FILTER (event = 'commit') AS commits,
    count(DISTINCT author_login) AS commit_authors,
    (
        SELECT count(*)
        FROM current_commits AS recent
        WHERE recent.repo_id = dated.repo_id
            AND committed_at >= week_start - INTERVAL 21 DAYS
            AND committed_at < week_start + INTERVAL 7 DAYS
    ) AS commits_4_weeks,
    count(*) FILTER (event = 'proposed') AS prs_opened,
    count(*) FILTER (event = 'merged') AS prs_merged,
    count(*) FILTER (event = 'reported') AS issues_opened,
    count(*) FILTER (event = 'closed') AS issues_closed
FROM (SELECT *, date_trunc('week', moment)::TIMESTAMP AS week_start FROM events) AS dated
WHERE week_start IS NOT NULL
GROUP BY repo_id, week_start
