-- uses: payload_problems
SELECT
    (doc ->> '$.id')::BIGINT AS repo_id,
    doc ->> '$.full_name' AS full_name,
    doc ->> '$.owner.login' AS owner_login,
    doc ->> '$.name' AS name,
    doc ->> '$.description' AS description,
    doc ->> '$.language' AS language,
    (doc ->> '$.stargazers_count')::BIGINT AS stargazers_count,
    (doc ->> '$.forks_count')::BIGINT AS forks_count,
    (doc ->> '$.watchers_count')::BIGINT AS watchers_count,
    (doc ->> '$.open_issues_count')::BIGINT AS open_issues_count,
    try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    try_cast(doc ->> '$.updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
    coalesce(array_to_string(doc ->> '$.topics[*]', ','), '') AS topics,
    fetched_at AS ingested_at,
    record_id
FROM payload_problems
WHERE entity = 'repos'
    AND problem IS NULL
    AND requested_name IN (SELECT full_name FROM tracked_repos)
