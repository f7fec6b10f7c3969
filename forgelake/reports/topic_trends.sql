-- uses: current_repos
WITH tagged AS (
    SELECT DISTINCT
        repo_id, stargazers_count, lower(trim(unnest(string_split(topics, ',')), ' ')) AS topic
    FROM current_repos
),
work AS (
    SELECT topic, count(DISTINCT (repo_id, sha)) AS commits, count(DISTINCT author_login) AS authors
    FROM tagged
    JOIN raw_commits USING (repo_id)
    GROUP BY topic
)
SELECT
    topic,
    count(*) AS total_repos,
    ifnull(sum(stargazers_count), 0)::BIGINT AS total_stars,
    ifnull(commits, 0) AS total_commits,
    ifnull(authors, 0) AS unique_authors
FROM tagged
LEFT JOIN work USING (topic)
WHERE topic <> ''
GROUP BY ALL
