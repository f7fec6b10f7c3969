-- uses: landed_issues
SELECT DISTINCT ON (issue_id)
    * EXCLUDE (record_id),
    CASE
        WHEN record_id IS NULL THEN 'kept'
        WHEN issue_id IN (SELECT issue_id FROM raw_issues) THEN 'updated'
        ELSE 'inserted'
    END AS origin
FROM (FROM raw_issues UNION ALL BY NAME FROM landed_issues)
ORDER BY issue_id, ingested_at DESC, record_id DESC NULLS LAST
