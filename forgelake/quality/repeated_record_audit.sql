WITH records AS (
    SELECT 'raw_repos' AS table_name, repo_id::VARCHAR AS record_key, ingested_at, to_json(t) AS doc
    FROM raw_repos t
    UNION ALL
    SELECT 'raw_commits', repo_id || ':' || sha, ingested_at, to_json(t) FROM raw_commits t
    UNION ALL
    SELECT 'raw_pull_requests', pr_id::VARCHAR, ingested_at, to_json(t) FROM raw_pull_requests t
    UNION ALL
    SELECT 'raw_issues', issue_id::VARCHAR, ingested_at, to_json(t) FROM raw_issues t
)
SELECT
    table_name,
    record_key,
    count(*) AS row_count,
    count(DISTINCT ingested_at) AS sightings,
    count(DISTINCT json_merge_patch(doc, '{"ingested_at": null}')::VARCHAR) AS versions,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM records
GROUP BY ALL
HAVING row_count > 1
