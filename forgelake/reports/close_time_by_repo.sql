-- uses: fct_issues
SELECT
    repo_id,
    count(*) AS total_issues,
    count(issue_closed_at) AS closed_issues,
    avg(hours_to_close) AS avg_hours_to_close,
    list_sort(list(hours_to_close))[(count(hours_to_close) + 1) // 2] AS median_hours,
    avg_hours_to_close / (SELECT nullif(avg(hours_to_close), 0) FROM fct_issues) AS ratio_to_overall
FROM fct_issues
GROUP BY repo_id
