-- uses: current_repos AS raw_repos
-- uses: fct_pull_requests
SELECT
    pr_id, fact.repo_id, fact.author_login, pr_state, is_merged, hours_to_merge, pr_size,
    min(seen.ingested_at) AS first_ingested_at,
    max(seen.ingested_at) AS ingested_at
FROM fct_pull_requests AS fact
JOIN raw_pull_requests AS seen USING (pr_id)
GROUP BY ALL
