SELECT DISTINCT ON (pr_id) * FROM raw_pull_requests ORDER BY pr_id, ingested_at DESC
