-- uses: payload_problems
WITH resolved AS (
    SELECT DISTINCT ON (requested_name)
        requested_name AS full_name,
        (doc ->> '$.id')::BIGINT AS repo_id,
        doc ->> '$.full_name' AS returned_name
    FROM payload_problems
    WHERE entity = 'repos'
        AND problem IS NULL
        AND requested_name IN (SELECT full_name FROM tracked_repos)
        AND requested_name NOT IN (SELECT full_name FROM raw_repos)
    ORDER BY requested_name, fetched_at DESC, record_id DESC
)
SELECT entity, full_name, repo_id, returned_name, count(*) AS recovered_rows
FROM payload_problems
JOIN resolved ON full_name = requested_name
WHERE entity <> 'repos' AND problem IS NULL
GROUP BY ALL
