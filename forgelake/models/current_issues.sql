SELECT DISTINCT ON (issue_id) * FROM raw_issues ORDER BY issue_id, ingested_at DESC
