-- uses: fetched_records
WITH misses AS (
    SELECT DISTINCT full_name, regexp_full_match(full_name, '[^/]+/[^/]+') AS well_formed
    FROM tracked_repos
    WHERE full_name NOT IN (SELECT full_name FROM raw_repos)
),
answers AS (
    SELECT requested_name, doc ->> '$.full_name' AS returned_name
    FROM fetched_records
    WHERE entity = 'repos' AND returned_name IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY requested_name)
)
SELECT
    full_name,
    if(well_formed, split_part(full_name, '/', 1), NULL) AS owner_part,
    if(well_formed, split_part(full_name, '/', 2), NULL) AS name_part,
    returned_name,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN returned_name IS NULL THEN 'not_found'
        WHEN returned_name <> full_name THEN 'renamed'
        ELSE 'not_loaded'
    END AS reason
FROM misses
LEFT JOIN answers ON requested_name = full_name
