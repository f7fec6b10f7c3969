WITH RECURSIVE signed AS (
    SELECT
        sha,
        'login:' || nullif(lower(trim(author_login, ' ')), '') AS login,
        'email:' || nullif(lower(trim(author_email, ' ')), '') AS email
    FROM raw_commits
),
links AS (
    SELECT sha, login AS author_alias, email AS other FROM signed WHERE login IS NOT NULL
    UNION SELECT sha, email, login FROM signed WHERE email IS NOT NULL
),
-- An alias whose key has just dropped hands it on to those neighbours that have a greater one.
members (author_alias, identity_key) USING KEY (author_alias) AS (
    SELECT DISTINCT author_alias, author_alias FROM links
    UNION ALL
    SELECT other, min(changed.identity_key)
    FROM members AS changed
    JOIN links USING (author_alias)
    JOIN recurring.members AS known ON known.author_alias = other
    WHERE changed.identity_key < known.identity_key
    GROUP BY other
),
identities AS (
    SELECT
        identity_key,
        count(DISTINCT author_alias) AS alias_count,
        count(DISTINCT sha) AS identity_commits
    FROM members
    JOIN links USING (author_alias)
    GROUP BY ALL
)
SELECT * FROM members JOIN identities USING (identity_key)
