WITH spaced AS (
    SELECT
        author_login,
        committed_at,
        committed_at > INTERVAL 60 MINUTES
            + lag(committed_at) OVER (PARTITION BY author_login ORDER BY committed_at) AS after_gap
    FROM (SELECT DISTINCT author_login, sha, committed_at FROM raw_commits)
    WHERE committed_at IS NOT NULL AND NOT ends_with(author_login, '[bot]')
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_gap) OVER (PARTITION BY author_login ORDER BY committed_at) AS gaps
    FROM spaced
)
SELECT
    author_login,
    min(committed_at) AS session_start,
    max(committed_at) AS session_end,
    count(*) AS commits
FROM numbered
GROUP BY author_login, gaps
