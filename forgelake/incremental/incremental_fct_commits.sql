-- uses: commits_after_fetch AS raw_commits
-- uses: fct_commits
SELECT * FROM fct_commits
