WITH members AS (
    SELECT repo_id, contributor_login, count(*) OVER (PARTITION BY repo_id) AS contributors
    FROM raw_contributors
    WHERE contributor_type = 'User' AND contributor_login IS NOT NULL
    GROUP BY repo_id, contributor_login
)
SELECT
    a.repo_id AS repo_id_a,
    b.repo_id AS repo_id_b,
    count(*) AS shared_contributors,
    a.contributors AS contributors_a,
    b.contributors AS contributors_b,
    count(*) / (a.contributors + b.contributors - count(*)) AS jaccard
FROM members a
JOIN members b ON a.contributor_login = b.contributor_login AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.contributors, b.contributors
HAVING shared_contributors >= 3
