SELECT * RENAME (sha AS commit_id, message AS commit_message) FROM raw_commits
