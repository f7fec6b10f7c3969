-- uses: payload_problems
-- uses: repo_id_lookup
SELECT
    repo_id,
    requested_name AS repo_full_name,
    if((doc ->> '$.type') = 'Anonymous', NULL, doc ->> '$.login') AS contributor_login,
    if((doc ->> '$.type') = 'Anonymous', doc ->> '$.name', NULL) AS contributor_name,
    if(json_exists(doc, '$.contributions'), (doc ->> '$.contributions')::INT, 0) AS contributions,
    if(json_exists(doc, '$.type'), doc ->> '$.type', 'User') AS contributor_type,
    fetched_at AS ingested_at
FROM payload_problems
JOIN repo_id_lookup ON full_name = requested_name
WHERE entity = 'contributors' AND problem IS NULL AND repo_id IS NOT NULL
