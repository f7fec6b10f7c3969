SELECT
    repo_id,
    row_number() OVER (
        PARTITION BY repo_id
        ORDER BY
            max(contributions) DESC NULLS LAST,
            contributor_login NULLS LAST,
            contributor_name NULLS LAST
    ) AS contributor_rank,
    contributor_login,
    contributor_name,
    max(contributions) AS contributions
FROM raw_contributors
GROUP BY repo_id, contributor_login, contributor_name
QUALIFY contributor_rank <= 200
