-- uses: current_commits
WITH people AS (
    SELECT
        repo_id,
        author_login,
        count(*) AS commits,
        row_number() OVER by_commits AS place,
        sum(count(*)) OVER by_commits * 2 > sum(count(*)) OVER (PARTITION BY repo_id) AS majority
    FROM current_commits
    WHERE NOT ends_with(author_login, '[bot]')
    GROUP BY repo_id, author_login
    WINDOW by_commits AS (PARTITION BY repo_id ORDER BY count(*) DESC, author_login)
)
SELECT
    repo_id,
    sum(commits)::BIGINT AS total_commits,
    count(*) AS authors,
    min(place) FILTER (majority) AS bus_factor,
    arg_min(author_login, place) AS top_author,
    max(commits) / total_commits AS top_author_share
FROM people
GROUP BY repo_id
