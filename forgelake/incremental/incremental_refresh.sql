-- uses: merged_repos AS raw_repos
-- uses: merged_commits AS raw_commits
-- uses: merged_pull_requests AS raw_pull_requests
-- uses: agg_language_trends
SELECT * FROM agg_language_trends
