-- uses: payload_problems
WITH wanted AS (
    SELECT DISTINCT
        full_name,
        unnest(['commits', 'pull_requests', 'issues', 'contributors']) AS entity,
        full_name IN (SELECT full_name FROM raw_repos) AS has_id
    FROM tracked_repos
)
SELECT
    full_name,
    wanted.entity,
    count(record_id) AS records,
    count(*) FILTER (problem IN ('bad_json', 'missing_key')) AS bad_records,
    CASE WHEN NOT has_id THEN 'skipped' WHEN bad_records > 0 THEN 'failed' ELSE 'loaded' END
        AS outcome,
    if(outcome = 'loaded', records - count(problem), 0) AS rows_kept
FROM wanted
LEFT JOIN payload_problems AS fetched
    ON fetched.requested_name = wanted.full_name AND fetched.entity = wanted.entity
GROUP BY full_name, wanted.entity, has_id
