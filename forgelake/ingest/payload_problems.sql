-- All fetched records, with what is wrong with the payload, if anything.
-- uses: fetched_records
SELECT
    *,
    CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN entity = 'issues' AND json_exists(doc, '$.pull_request') THEN 'pull_request'
        WHEN entity = 'commits' AND (doc ->> '$.sha') IS NULL THEN 'missing_key'
        WHEN entity = 'repos' AND ((doc ->> '$.id') IS NULL OR (doc ->> '$.full_name') IS NULL)
            THEN 'missing_key'
        WHEN entity IN ('pull_requests', 'issues')
            AND ((doc ->> '$.id') IS NULL OR (doc ->> '$.number') IS NULL)
            THEN 'missing_key'
    END AS problem
FROM fetched_records
