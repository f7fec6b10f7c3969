-- uses: stg_commits
SELECT
    staged.* EXCLUDE (author_email, ingested_at),
    date_trunc('week', committed_at)::TIMESTAMP AS commit_week,
    date_trunc('month', committed_at)::TIMESTAMP AS commit_month,
    language AS primary_language,
    staged.ingested_at
FROM stg_commits AS staged
LEFT JOIN raw_repos USING (repo_id)
