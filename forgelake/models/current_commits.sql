SELECT DISTINCT ON (repo_id, sha) * FROM raw_commits ORDER BY repo_id, sha, ingested_at DESC
