-- uses: landed_repos
SELECT * FROM raw_repos ANTI JOIN landed_repos USING (repo_id)
UNION ALL BY NAME (
    SELECT DISTINCT ON (repo_id) * EXCLUDE (record_id)
    FROM (FROM raw_repos UNION ALL BY NAME FROM landed_repos)
    SEMI JOIN landed_repos USING (repo_id)
    ORDER BY repo_id, ingested_at DESC, record_id DESC
)
