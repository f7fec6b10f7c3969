-- uses: ingest_repos AS raw_repos
-- uses: landed_commits
SELECT * FROM raw_commits ANTI JOIN landed_commits USING (repo_id, sha)
UNION ALL BY NAME (
    SELECT DISTINCT ON (repo_id, sha) * EXCLUDE (record_id)
    FROM (FROM raw_commits UNION ALL BY NAME FROM landed_commits)
    SEMI JOIN landed_commits USING (repo_id, sha)
    ORDER BY repo_id, sha, ingested_at DESC, record_id DESC
)
