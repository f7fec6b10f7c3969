-- uses: payload_problems
-- uses: repo_id_lookup
SELECT
    (doc ->> '$.id')::BIGINT AS pr_id,
    (doc ->> '$.number')::BIGINT AS pr_number,
    repo_id,
    requested_name AS repo_full_name,
    left(doc ->> '$.title', 300) AS title,
    doc ->> '$.state' AS state,
    doc ->> '$.user.login' AS author_login,
    try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    try_cast(doc ->> '$.updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
    try_cast(doc ->> '$.closed_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_at,
    try_cast(doc ->> '$.merged_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS merged_at,
    if(json_exists(doc, '$.comments'), (doc ->> '$.comments')::INT, 0) AS comments,
    if(json_exists(doc, '$.review_comments'), (doc ->> '$.review_comments')::INT, 0)
        AS review_comments,
    if(json_exists(doc, '$.commits'), (doc ->> '$.commits')::INT, 0) AS commits,
    if(json_exists(doc, '$.additions'), (doc ->> '$.additions')::INT, 0) AS additions,
    if(json_exists(doc, '$.deletions'), (doc ->> '$.deletions')::INT, 0) AS deletions,
    if(json_exists(doc, '$.changed_files'), (doc ->> '$.changed_files')::INT, 0) AS changed_files,
    fetched_at AS ingested_at,
    record_id
FROM payload_problems
JOIN repo_id_lookup ON full_name = requested_name
WHERE entity = 'pull_requests' AND problem IS NULL AND repo_id IS NOT NULL
