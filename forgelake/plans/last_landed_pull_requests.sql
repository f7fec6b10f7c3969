-- uses: landed_pull_requests
SELECT DISTINCT ON (pr_id) * EXCLUDE (record_id)
FROM landed_pull_requests
ORDER BY pr_id, ingested_at DESC, record_id DESC
