-- uses: stg_issues
SELECT
    staged.* EXCLUDE (issue_updated_at, ingested_at),
    language AS primary_language,
    issue_closed_at IS NOT NULL AS is_closed,
    date_diff('hour', issue_created_at, issue_closed_at) AS hours_to_close,
    if(
        comment_count = 0,
        'no discussion',
        if(comment_count < 5, 'light discussion', 'heavy discussion')
    ) AS discussion_level,
    date_trunc('week', issue_created_at)::TIMESTAMP AS issue_week,
    date_trunc('month', issue_created_at)::TIMESTAMP AS issue_month
FROM stg_issues AS staged
LEFT JOIN raw_repos USING (repo_id)
