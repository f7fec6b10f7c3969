-- uses: agg_repo_activity
SELECT * FROM agg_repo_activity
