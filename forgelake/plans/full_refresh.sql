-- uses: ingest_repos AS raw_repos
-- uses: ingest_commits AS raw_commits
-- uses: last_landed_pull_requests AS raw_pull_requests
-- uses: ingest_issues AS raw_issues
-- uses: agg_repo_activity
SELECT * FROM agg_repo_activity
