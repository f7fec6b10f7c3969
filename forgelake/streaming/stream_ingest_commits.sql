-- uses: landed_commits
SELECT record_id, * EXCLUDE (record_id) FROM landed_commits
