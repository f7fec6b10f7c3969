WITH RECURSIVE pairs AS (
    SELECT
        ['author', author_login] AS author,
        ['repo', repo_id::VARCHAR] AS repo,
        count(DISTINCT sha) AS weight
    FROM raw_commits
    WHERE NOT ends_with(author_login, '[bot]')
    GROUP BY ALL
),
links AS (
    SELECT
        src, dst,
        weight / sum(weight) OVER (PARTITION BY src) AS portion,
        count(DISTINCT src) OVER () AS nodes
    FROM (
        SELECT author AS src, repo AS dst, weight FROM pairs
        UNION ALL SELECT repo, author, weight FROM pairs
    )
),
scores AS (
    SELECT DISTINCT 0 AS iteration, src AS node, 1 / nodes AS score FROM links
    UNION ALL
    SELECT iteration + 1, dst, 0.15 / nodes + 0.85 * sum(score * portion)
    FROM scores
    JOIN links ON src = node
    WHERE iteration < 20
    GROUP BY iteration, dst, nodes
)
SELECT node[1] AS node_kind, node[2] AS node_key, score FROM scores WHERE iteration = 20
