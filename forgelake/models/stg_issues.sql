SELECT * RENAME (
    title AS issue_title, state AS issue_state, created_at AS issue_created_at,
    updated_at AS issue_updated_at, closed_at AS issue_closed_at, comments AS comment_count
)
FROM raw_issues
