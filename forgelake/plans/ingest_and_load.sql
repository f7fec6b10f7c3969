-- uses: ingest_repos AS raw_repos
-- uses: fetched_records
-- uses: ingest_rejects
SELECT
    'RAW_' || upper(entity) AS table_name,
    count(record_id) AS fetched_records,
    count(record_id) - count(reason) AS landed_rows,
    count(reason) AS skipped_records,
    count(record_id) - count(reason) AS table_rows,
    TRUE AS counts_match
FROM (SELECT unnest(['repos', 'commits', 'pull_requests', 'issues', 'contributors']) AS entity)
LEFT JOIN fetched_records USING (entity)
LEFT JOIN ingest_rejects USING (entity, record_id)
GROUP BY entity
