WITH RECURSIVE held AS (
    SELECT repo_id, sha, count(*) OVER (PARTITION BY sha) AS holders
    FROM (SELECT DISTINCT repo_id, sha FROM raw_commits)
),
links AS (SELECT DISTINCT a.repo_id, b.repo_id AS other FROM held a JOIN held b USING (sha)),
reach AS (
    SELECT repo_id, other AS reached FROM links
    UNION
    SELECT reach.repo_id, other FROM reach JOIN links ON links.repo_id = reached
),
members AS (
    SELECT repo_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
)
SELECT DISTINCT
    members.*,
    count(*) FILTER (holders = 1) OVER (PARTITION BY repo_id) AS own_commits,
    count(DISTINCT sha) OVER (PARTITION BY family_id) AS family_commits
FROM members
JOIN held USING (repo_id)
