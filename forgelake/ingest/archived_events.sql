-- All archived lines. `doc` is the line if that is a complete JSON object.
SELECT
    *,
    (doc ->> '$.id')::BIGINT AS event_id,
    doc ->> '$.type' AS event_type,
    (doc ->> '$.repo.id')::BIGINT AS repo_id,
    doc ->> '$.repo.name' AS repo_name,
    try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS happened_at
FROM (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS doc
    FROM archive_lines
)
