SELECT DISTINCT repo_id, pr_id, merged_at, sha, committed_at
FROM raw_pull_requests
JOIN raw_commits USING (repo_id)
WHERE committed_at BETWEEN merged_at - INTERVAL 10 MINUTES AND merged_at + INTERVAL 10 MINUTES
    AND contains(message, '(#' || pr_number || ')')
