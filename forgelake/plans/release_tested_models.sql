-- uses: current_repos
-- uses: current_pull_requests
-- uses: current_issues
WITH repos AS (
    SELECT DISTINCT ON (full_name) *
    FROM current_repos
    ORDER BY full_name, ingested_at DESC, repo_id DESC
),
kept (table_name, repo_id, has_null, state, is_backwards) AS (
    SELECT 'raw_repos', repo_id, language ISNULL, NULL, NULL FROM repos
    UNION ALL
    SELECT 'raw_commits', repo_id, committed_at ISNULL, NULL, NULL
    FROM (SELECT DISTINCT ON (sha) * FROM raw_commits ORDER BY sha, ingested_at DESC, repo_id DESC)
    UNION ALL
    SELECT 'raw_pull_requests', repo_id, state ISNULL, state, merged_at < created_at
    FROM current_pull_requests
    UNION ALL SELECT 'raw_issues', repo_id, state ISNULL, state, NULL FROM current_issues
    UNION ALL
    SELECT 'raw_contributors', repo_id, contributions ISNULL, NULL, NULL FROM raw_contributors
),
landed AS (
    SELECT 'raw_repos' AS table_name, repo_id FROM raw_repos
    UNION ALL SELECT 'raw_commits', repo_id FROM raw_commits
    UNION ALL SELECT 'raw_pull_requests', repo_id FROM raw_pull_requests
    UNION ALL SELECT 'raw_issues', repo_id FROM raw_issues
    UNION ALL SELECT 'raw_contributors', repo_id FROM raw_contributors
),
outcomes AS (
    SELECT
        table_name,
        repo_id,
        CASE
            WHEN has_null THEN 'not_null'
            WHEN state NOT IN ('open', 'closed') THEN 'accepted_values'
            WHEN is_backwards THEN 'merged_after_created'
            WHEN table_name <> 'raw_contributors'
                AND repo_id NOT IN (SELECT repo_id FROM repos WHERE language NOTNULL)
                THEN 'relationships'
            ELSE 'released'
        END AS outcome
    FROM kept
    UNION ALL
    SELECT *, 'superseded' FROM (FROM landed EXCEPT ALL SELECT table_name, repo_id FROM kept)
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
