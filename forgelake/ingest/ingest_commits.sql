-- uses: landed_commits
SELECT * EXCLUDE (record_id) FROM landed_commits
