-- uses: current_pull_requests
-- uses: current_issues
SELECT 'pull_request' AS item_kind, pr_id AS item_id, pr_number AS item_number, *
FROM current_pull_requests
UNION ALL BY NAME
SELECT 'issue' AS item_kind, issue_id AS item_id, issue_number AS item_number, *
FROM current_issues
