-- uses: landed_pull_requests
SELECT DISTINCT ON (pr_id)
    * EXCLUDE (record_id),
    CASE
        WHEN record_id IS NULL THEN 'kept'
        WHEN pr_id IN (SELECT pr_id FROM raw_pull_requests) THEN 'updated'
        ELSE 'inserted'
    END AS origin
FROM (FROM raw_pull_requests UNION ALL BY NAME FROM landed_pull_requests)
ORDER BY pr_id, ingested_at DESC, record_id DESC NULLS LAST
