-- One row per model row and tested column, as text, with the row's own key.
-- uses: stg_repos
-- uses: stg_commits
-- uses: stg_pull_requests
-- uses: stg_issues
-- uses: stg_contributors
-- uses: dim_repos
-- uses: dim_users
-- uses: fct_commits
-- uses: fct_pull_requests
-- uses: fct_issues
WITH records AS (
    SELECT 'stg_repos' AS model, repo_id::VARCHAR AS record_key, to_json(m) AS doc FROM stg_repos m
    UNION ALL SELECT 'stg_commits', commit_id, to_json(m) FROM stg_commits m
    UNION ALL SELECT 'stg_pull_requests', pr_id::VARCHAR, to_json(m) FROM stg_pull_requests m
    UNION ALL SELECT 'stg_issues', issue_id::VARCHAR, to_json(m) FROM stg_issues m
    UNION ALL SELECT 'stg_contributors', repo_id::VARCHAR, to_json(m) FROM stg_contributors m
    UNION ALL SELECT 'dim_repos', repo_id::VARCHAR, to_json(m) FROM dim_repos m
    UNION ALL SELECT 'dim_users', user_login, to_json(m) FROM dim_users m
    UNION ALL SELECT 'fct_commits', commit_id, to_json(m) FROM fct_commits m
    UNION ALL SELECT 'fct_pull_requests', pr_id::VARCHAR, to_json(m) FROM fct_pull_requests m
    UNION ALL SELECT 'fct_issues', issue_id::VARCHAR, to_json(m) FROM fct_issues m
),
tests (models, column_name, rules) AS (
    VALUES
        (['stg_repos', 'dim_repos'], 'repo_id', ['not_null', 'unique']),
        (['stg_repos', 'dim_repos'], 'repo_full_name', ['not_null', 'unique']),
        (['stg_repos', 'dim_repos'], 'primary_language', ['not_null']),
        (['stg_commits', 'fct_commits'], 'commit_id', ['not_null', 'unique']),
        (['stg_commits', 'fct_commits'], 'committed_at', ['not_null']),
        (['stg_pull_requests', 'fct_pull_requests'], 'pr_id', ['not_null', 'unique']),
        (['stg_issues', 'fct_issues'], 'issue_id', ['not_null', 'unique']),
        (['stg_commits', 'stg_pull_requests', 'stg_issues'], 'repo_id', ['not_null']),
        (['stg_pull_requests'], 'pr_state', ['not_null', 'accepted_values']),
        (['stg_issues'], 'issue_state', ['not_null', 'accepted_values']),
        (['stg_contributors'], 'repo_id', ['not_null']),
        (['stg_contributors'], 'contribution_count', ['not_null']),
        (['dim_users'], 'user_login', ['not_null', 'unique']),
        (['dim_users'], 'total_commits', ['not_null']),
        (['fct_commits', 'fct_pull_requests', 'fct_issues'], 'repo_id',
            ['not_null', 'relationships']),
        (['fct_pull_requests'], 'pr_size', ['accepted_values']),
        (['fct_pull_requests'], 'pr_merged_at', ['merged_after_created']),
        (['fct_issues'], 'discussion_level', ['accepted_values'])
)
SELECT model, column_name, unnest(rules) AS rule, record_key, doc ->> column_name AS value
FROM (SELECT unnest(models) AS model, column_name, rules FROM tests)
LEFT JOIN records USING (model)
