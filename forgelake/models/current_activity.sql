-- uses: current_commits
-- uses: current_items
SELECT 'commit' AS activity_kind, repo_id, author_login FROM current_commits
UNION ALL
SELECT item_kind, repo_id, author_login FROM current_items
