-- uses: current_activity
WITH judged AS (
    SELECT
        *,
        ends_with(author_login, '[bot]') OR EXISTS (
            SELECT 1
            FROM raw_contributors
            WHERE contributor_type = 'Bot' AND contributor_login = author_login
        ) AS is_bot
    FROM current_activity
)
SELECT
    repo_id,
    activity_kind,
    count(*) FILTER (NOT is_bot) AS by_people,
    count(*) FILTER (is_bot) AS by_bots,
    count(*) FILTER (author_login IS NULL) AS by_unknown,
    by_bots / count(*) AS bot_share
FROM judged
GROUP BY repo_id, activity_kind
