-- uses: payload_problems
-- uses: repo_id_lookup
SELECT
    doc ->> '$.sha' AS sha,
    repo_id,
    requested_name AS repo_full_name,
    doc ->> '$.author.login' AS author_login,
    doc ->> '$.commit.author.name' AS author_name,
    doc ->> '$.commit.author.email' AS author_email,
    left(coalesce(doc ->> '$.commit.message', ''), 500) AS message,
    try_cast(doc ->> '$.commit.author.date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS committed_at,
    fetched_at AS ingested_at,
    record_id
FROM payload_problems
JOIN repo_id_lookup ON full_name = requested_name
WHERE entity = 'commits' AND problem IS NULL AND repo_id IS NOT NULL
