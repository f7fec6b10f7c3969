-- uses: stg_pull_requests
SELECT
    staged.* EXCLUDE (pr_updated_at, ingested_at, lines),
    language AS primary_language,
    pr_merged_at IS NOT NULL AS is_merged,
    date_diff('hour', pr_created_at, pr_merged_at) AS hours_to_merge,
    if(lines < 50, 'small', if(lines < 250, 'medium', 'large')) AS pr_size,
    date_trunc('week', pr_created_at)::TIMESTAMP AS pr_week,
    date_trunc('month', pr_created_at)::TIMESTAMP AS pr_month
FROM (SELECT *, lines_added::BIGINT + lines_deleted AS lines FROM stg_pull_requests) AS staged
LEFT JOIN raw_repos USING (repo_id)
