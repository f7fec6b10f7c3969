SELECT
    full_name,
    (
        SELECT repo_id
        FROM raw_repos
        WHERE raw_repos.full_name = tracked.full_name
        ORDER BY ingested_at DESC, repo_id DESC
        LIMIT 1
    ) AS repo_id
FROM (SELECT DISTINCT full_name FROM tracked_repos) AS tracked
