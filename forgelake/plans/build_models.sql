-- uses: stg_pull_requests
-- uses: dim_repos
-- uses: dim_users
-- uses: fct_commits
-- uses: fct_pull_requests
-- uses: fct_issues
-- uses: agg_repo_activity
-- uses: agg_language_trends
-- uses: agg_contributor_stats
SELECT 'stg_repos' AS model, 'staging' AS layer, count(*) AS row_count FROM raw_repos
UNION ALL SELECT 'stg_commits', 'staging', count(*) FROM raw_commits
UNION ALL SELECT 'stg_pull_requests', 'staging', count(*) FROM stg_pull_requests
UNION ALL SELECT 'stg_issues', 'staging', count(*) FROM raw_issues
UNION ALL SELECT 'stg_contributors', 'staging', count(*) FROM raw_contributors
UNION ALL SELECT 'dim_repos', 'analytics', count(*) FROM dim_repos
UNION ALL SELECT 'dim_users', 'analytics', count(*) FROM dim_users
UNION ALL SELECT 'fct_commits', 'analytics', count(*) FROM fct_commits
UNION ALL SELECT 'fct_pull_requests', 'analytics', count(*) FROM fct_pull_requests
UNION ALL SELECT 'fct_issues', 'analytics', count(*) FROM fct_issues
UNION ALL SELECT 'agg_repo_activity', 'analytics', count(*) FROM agg_repo_activity
UNION ALL SELECT 'agg_language_trends', 'analytics', count(*) FROM agg_language_trends
UNION ALL SELECT 'agg_contributor_stats', 'analytics', count(*) FROM agg_contributor_stats
