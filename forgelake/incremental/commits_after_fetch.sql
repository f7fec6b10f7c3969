-- uses: landed_commits
SELECT * FROM raw_commits
UNION ALL
SELECT * EXCLUDE (record_id)
FROM landed_commits
ANTI JOIN raw_commits USING (repo_id, sha)
QUALIFY row_number() OVER (PARTITION BY repo_id, sha ORDER BY ingested_at DESC, record_id DESC) = 1
