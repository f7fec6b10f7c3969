WITH landed AS (
    SELECT 'raw_repos' AS table_name, ingested_at::DATE AS load_date, 1 AS one FROM raw_repos
    UNION ALL SELECT 'raw_commits', ingested_at::DATE, 1 FROM raw_commits
    UNION ALL SELECT 'raw_pull_requests', ingested_at::DATE, 1 FROM raw_pull_requests
    UNION ALL SELECT 'raw_issues', ingested_at::DATE, 1 FROM raw_issues
    UNION ALL SELECT 'raw_contributors', ingested_at::DATE, 1 FROM raw_contributors
),
calendar AS (
    SELECT
        table_name,
        unnest(generate_series(min(load_date), last_day, INTERVAL 1 DAY))::DATE AS load_date
    FROM landed, (SELECT max(load_date) AS last_day FROM landed)
    GROUP BY table_name, last_day
),
days AS (
    SELECT table_name, load_date, count(one) AS row_count
    FROM calendar
    LEFT JOIN landed USING (table_name, load_date)
    GROUP BY ALL
)
SELECT
    days.*,
    avg(earlier.row_count) AS usual_rows,
    CASE
        WHEN ifnull(usual_rows, 0) = 0 THEN 'unrated'
        WHEN days.row_count = 0 THEN 'missing'
        WHEN days.row_count * 1.5 < usual_rows THEN 'low'
        WHEN days.row_count > usual_rows * 1.5 THEN 'high'
        ELSE 'usual'
    END AS status
FROM days
LEFT JOIN days AS earlier
    ON earlier.table_name = days.table_name
    AND days.load_date - earlier.load_date IN (7, 14, 21, 28)
GROUP BY days.table_name, days.load_date, days.row_count
