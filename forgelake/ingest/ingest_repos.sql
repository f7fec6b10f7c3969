-- uses: landed_repos
SELECT * EXCLUDE (record_id) FROM landed_repos
