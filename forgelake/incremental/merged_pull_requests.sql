-- uses: ingest_repos AS raw_repos
-- uses: landed_pull_requests
SELECT * FROM raw_pull_requests ANTI JOIN landed_pull_requests USING (pr_id)
UNION ALL BY NAME (
    SELECT DISTINCT ON (pr_id) * EXCLUDE (record_id)
    FROM (FROM raw_pull_requests UNION ALL BY NAME FROM landed_pull_requests)
    SEMI JOIN landed_pull_requests USING (pr_id)
    ORDER BY pr_id, ingested_at DESC, record_id DESC
)
