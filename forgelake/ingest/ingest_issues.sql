-- uses: landed_issues
SELECT * EXCLUDE (record_id) FROM landed_issues
