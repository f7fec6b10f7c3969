-- uses: current_items
WITH freshest AS (
    SELECT DISTINCT ON (item_kind, item_id) *
    FROM (
        SELECT 'pull_request' AS item_kind, pr_id AS item_id, updated_at, ingested_at, state
        FROM raw_pull_requests
        UNION ALL SELECT 'issue', issue_id, updated_at, ingested_at, state FROM raw_issues
    )
    ORDER BY item_kind, item_id, updated_at DESC NULLS LAST, ingested_at DESC
)
SELECT
    item_kind,
    item_id,
    repo_id,
    shown.state AS shown_state,
    freshest.state AS freshest_state,
    date_diff('hour', date_trunc('hour', shown.updated_at), date_trunc('hour', freshest.updated_at))
        AS hours_behind
FROM current_items AS shown
JOIN freshest USING (item_kind, item_id)
WHERE shown.updated_at < freshest.updated_at
