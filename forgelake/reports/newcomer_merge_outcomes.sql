-- uses: current_pull_requests
WITH proposals AS (
    SELECT
        *,
        (
            SELECT count(DISTINCT sha)
            FROM raw_commits AS earlier
            WHERE earlier.repo_id = pr.repo_id
                AND earlier.author_login = pr.author_login
                AND earlier.committed_at < pr.created_at
        ) AS prior_commits
    FROM current_pull_requests AS pr
    WHERE created_at IS NOT NULL AND NOT ends_with(author_login, '[bot]')
)
SELECT
    repo_id,
    CASE
        WHEN prior_commits = 0 THEN 'newcomer'
        WHEN prior_commits <= 9 THEN 'occasional'
        ELSE 'regular'
    END AS experience,
    count(*) AS total_prs,
    count(merged_at) AS merged_prs,
    avg(date_diff('hour', created_at, merged_at)) AS avg_hours_to_merge
FROM proposals
GROUP BY ALL
