WITH sightings AS (
    SELECT
        *,
        closed_at IS NOT NULL AS is_closed,
        lag(closed_at IS NOT NULL) OVER (PARTITION BY issue_id ORDER BY ingested_at) AS was_closed
    FROM (SELECT DISTINCT issue_id, ingested_at, repo_id, closed_at FROM raw_issues)
)
SELECT
    issue_id,
    ingested_at,
    repo_id,
    if(
        was_closed IS NULL,
        if(is_closed, 'seen_closed', 'seen_open'),
        if(is_closed, 'closed', 'reopened')
    ) AS transition,
    closed_at,
    row_number() OVER (PARTITION BY issue_id ORDER BY ingested_at) AS transition_number
FROM sightings
WHERE is_closed IS DISTINCT FROM was_closed
