-- uses: current_pull_requests
SELECT * RENAME (
    title AS pr_title, state AS pr_state, created_at AS pr_created_at, updated_at AS pr_updated_at,
    closed_at AS pr_closed_at, merged_at AS pr_merged_at, comments AS comment_count,
    review_comments AS review_comment_count, commits AS commit_count, additions AS lines_added,
    deletions AS lines_deleted, changed_files AS files_changed
)
FROM current_pull_requests
