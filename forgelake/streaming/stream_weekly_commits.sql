-- uses: current_repos AS raw_repos
-- uses: fct_commits
SELECT primary_language, commit_week, count(*) AS commits, count(*) FILTER (is_late) AS late_commits
FROM (
    SELECT
        primary_language, commit_week, repo_id, commit_id,
        bool_and(ingested_at > committed_at + INTERVAL 168 HOURS) AS is_late
    FROM fct_commits
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
