-- uses: fct_commits
-- uses: fct_pull_requests
-- uses: fct_issues
WITH items AS (
    SELECT
        'pr' AS kind, repo_id, is_merged AS done, hours_to_merge AS hours,
        lines_added::BIGINT + lines_deleted AS lines
    FROM fct_pull_requests
    UNION ALL
    SELECT 'issue', repo_id, is_closed, hours_to_close, NULL FROM fct_issues
),
figures AS (
    SELECT
        kind,
        repo_id,
        count(done) AS total,
        count(*) FILTER (done) AS resolved,
        ifnull(round(avg(hours), 1), 0) AS mean_hours,
        ifnull(round(avg(lines)), 0) AS mean_lines,
        if(total = 0, '0%', round(resolved / total * 100, 1) || '%') AS rate
    FROM (SELECT DISTINCT unnest(['pr', 'issue']) AS kind, repo_id FROM fct_commits)
    LEFT JOIN items USING (kind, repo_id)
    GROUP BY kind, repo_id
)
SELECT
    fact.repo_id,
    repo_full_name,
    count(*) AS total_commits,
    count(DISTINCT author_login) AS unique_commit_authors,
    min(committed_at) AS first_commit_at,
    max(committed_at) AS last_commit_at,
    max(committed_at)::DATE - min(committed_at)::DATE AS active_days,
    pr.total AS total_prs,
    pr.resolved AS merged_prs,
    pr.total - pr.resolved AS unmerged_prs,
    pr.mean_hours AS avg_hours_to_merge,
    pr.mean_lines AS avg_lines_changed_per_pr,
    pr.rate AS pr_merge_rate,
    issue.total AS total_issues,
    issue.resolved AS closed_issues,
    issue.total - issue.resolved AS open_issues,
    issue.mean_hours AS avg_hours_to_close,
    issue.rate AS issue_closure_rate
FROM fct_commits AS fact
JOIN figures AS pr ON pr.repo_id = fact.repo_id AND pr.kind = 'pr'
JOIN figures AS issue ON issue.repo_id = fact.repo_id AND issue.kind = 'issue'
GROUP BY ALL
