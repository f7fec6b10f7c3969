-- uses: fct_pull_requests
SELECT
    repo_id,
    count(*) AS total_prs,
    count(pr_merged_at) AS merged_prs,
    avg(hours_to_merge) AS avg_hours_to_merge,
    list_sort(list(hours_to_merge))[(count(hours_to_merge) + 1) // 2] AS median_hours,
    list_sort(list(hours_to_merge))[(9 * count(hours_to_merge) + 9) // 10] AS p90_hours
FROM fct_pull_requests
GROUP BY repo_id
