-- uses: payload_problems
SELECT
    entity,
    record_id,
    requested_name,
    CASE
        WHEN requested_name NOT IN (SELECT full_name FROM tracked_repos) THEN 'untracked'
        WHEN entity <> 'repos' AND requested_name NOT IN (SELECT full_name FROM raw_repos)
            THEN 'unknown_repo'
        ELSE problem
    END AS reason,
    payload
FROM payload_problems
WHERE reason IS NOT NULL
