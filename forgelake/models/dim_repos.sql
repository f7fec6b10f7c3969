-- uses: stg_repos
SELECT
    * EXCLUDE (repo_created_at, repo_updated_at, ingested_at),
    (
        SELECT count(DISTINCT contributor_login)
        FROM raw_contributors AS listed
        WHERE listed.repo_id = stg_repos.repo_id AND listed.contributor_type = 'User'
    ) AS total_contributors,
    repo_created_at,
    repo_updated_at
FROM stg_repos
