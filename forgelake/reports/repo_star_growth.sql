-- uses: landed_repos
-- uses: current_repos
SELECT
    repo_id,
    fetched.full_name,
    fetched.stargazers_count AS stars,
    fetched.ingested_at::DATE - stored.ingested_at::DATE AS days_apart,
    fetched.stargazers_count - stored.stargazers_count AS stars_gained,
    fetched.forks_count - stored.forks_count AS forks_gained,
    stars_gained / nullif(days_apart, 0) AS stars_per_day
FROM (
    SELECT DISTINCT ON (repo_id) * FROM landed_repos
    ORDER BY repo_id, ingested_at DESC, record_id DESC
) AS fetched
JOIN current_repos AS stored USING (repo_id)
WHERE fetched.ingested_at > stored.ingested_at
