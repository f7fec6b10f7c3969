-- uses: current_issues
WITH spans AS (
    SELECT
        repo_id,
        date_trunc('week', created_at)::TIMESTAMP AS opened_in,
        date_trunc('week', if(closed_at < created_at, created_at, closed_at))::TIMESTAMP
            AS closed_in
    FROM current_issues
    WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT
        repo_id,
        unnest(
            generate_series(min(opened_in), max(ifnull(closed_in, opened_in)), INTERVAL 7 DAYS)
        ) AS week_start
    FROM spans
    GROUP BY repo_id
)
SELECT
    repo_id,
    week_start,
    count(*) FILTER (opened_in = week_start) AS opened,
    count(*) FILTER (closed_in = week_start) AS closed,
    count(*) FILTER (opened_in <= week_start) - count(*) FILTER (closed_in <= week_start) AS backlog
FROM calendar
JOIN spans USING (repo_id)
GROUP BY repo_id, week_start
