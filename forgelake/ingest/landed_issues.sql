-- uses: payload_problems
-- uses: repo_id_lookup
SELECT
    (doc ->> '$.id')::BIGINT AS issue_id,
    (doc ->> '$.number')::BIGINT AS issue_number,
    repo_id,
    requested_name AS repo_full_name,
    left(doc ->> '$.title', 300) AS title,
    doc ->> '$.state' AS state,
    doc ->> '$.user.login' AS author_login,
    try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    try_cast(doc ->> '$.updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
    try_cast(doc ->> '$.closed_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_at,
    if(json_exists(doc, '$.comments'), (doc ->> '$.comments')::INT, 0) AS comments,
    coalesce(array_to_string(doc ->> '$.labels[*].name', ','), '') AS labels,
    fetched_at AS ingested_at,
    record_id
FROM payload_problems
JOIN repo_id_lookup ON full_name = requested_name
WHERE entity = 'issues' AND problem IS NULL AND repo_id IS NOT NULL
