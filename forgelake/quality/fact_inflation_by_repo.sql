-- uses: stg_pull_requests
-- uses: fct_commits
-- uses: fct_pull_requests
-- uses: fct_issues
WITH facts AS (
    SELECT 'fct_commits' AS model, repo_id, commit_id AS record FROM fct_commits
    UNION ALL SELECT 'fct_pull_requests', repo_id, pr_id::VARCHAR FROM fct_pull_requests
    UNION ALL SELECT 'fct_issues', repo_id, issue_id::VARCHAR FROM fct_issues
),
staged AS (
    SELECT 'fct_commits' AS model, repo_id, count(*) AS staged_rows FROM raw_commits GROUP BY ALL
    UNION ALL SELECT 'fct_pull_requests', repo_id, count(*) FROM stg_pull_requests GROUP BY ALL
    UNION ALL SELECT 'fct_issues', repo_id, count(*) FROM raw_issues GROUP BY ALL
)
SELECT
    model,
    repo_id,
    count(DISTINCT record) AS records,
    count(*) AS fact_rows,
    staged_rows - records AS from_repeated_records,
    fact_rows - staged_rows AS from_repeated_repo,
    fact_rows / records AS inflation
FROM facts
JOIN staged USING (model, repo_id)
GROUP BY model, repo_id, staged_rows
HAVING fact_rows > records
