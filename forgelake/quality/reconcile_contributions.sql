SELECT
    repo_id,
    login,
    max(contributions)::BIGINT AS listed_contributions,
    count(DISTINCT sha) AS landed_commits,
    CASE
        WHEN listed_contributions IS NULL THEN 'unlisted'
        WHEN landed_commits = listed_contributions THEN 'complete'
        WHEN landed_commits < listed_contributions THEN 'partial'
        ELSE 'excess'
    END AS status
FROM (
    SELECT repo_id, contributor_login AS login, contributions FROM raw_contributors
    UNION ALL BY NAME SELECT repo_id, author_login AS login, sha FROM raw_commits
)
WHERE login IS NOT NULL
GROUP BY repo_id, login
