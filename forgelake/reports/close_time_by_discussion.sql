-- uses: current_repos AS raw_repos
-- uses: current_issues AS raw_issues
-- uses: fct_issues
SELECT
    issue_month,
    discussion_level,
    count(*) AS total_issues,
    count(issue_closed_at) AS closed_issues,
    closed_issues / total_issues AS closure_rate,
    avg(hours_to_close) AS avg_hours_to_close
FROM fct_issues
WHERE issue_month IS NOT NULL
GROUP BY issue_month, discussion_level
