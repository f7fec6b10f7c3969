SELECT DISTINCT ON (repo_id) * FROM raw_repos ORDER BY repo_id, ingested_at DESC
