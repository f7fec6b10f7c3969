-- uses: current_commits
-- uses: current_items
WITH words AS (
    SELECT repo_id, sha, unnest(regexp_extract_all(message, '#([A-Za-z0-9_]+)', 1)) AS word
    FROM current_commits
),
mentions AS (
    SELECT repo_id, sha, try_cast(word AS BIGINT) AS item_number
    FROM words
    WHERE regexp_full_match(word, '[0-9]{1,18}')
)
SELECT repo_id, sha, item_number, min(pr_id) AS pr_id, min(issue_id) AS issue_id
FROM mentions
LEFT JOIN current_items USING (repo_id, item_number)
GROUP BY ALL
