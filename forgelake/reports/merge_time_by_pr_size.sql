-- uses: current_repos AS raw_repos
-- uses: fct_pull_requests
SELECT
    ['language_size', 'language', 'size', 'all'][grouping(primary_language, pr_size) + 1] AS grain,
    primary_language,
    pr_size,
    count(*) AS total_prs,
    count(pr_merged_at) AS merged_prs,
    merged_prs / total_prs AS merge_rate,
    avg(hours_to_merge) AS avg_hours_to_merge
FROM fct_pull_requests
GROUP BY CUBE (primary_language, pr_size)
HAVING total_prs > 0
