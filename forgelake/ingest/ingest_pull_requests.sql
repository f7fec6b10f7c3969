-- uses: landed_pull_requests
SELECT * EXCLUDE (record_id) FROM landed_pull_requests
