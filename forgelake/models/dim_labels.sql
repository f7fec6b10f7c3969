-- uses: current_issues
WITH bridge AS (
    SELECT DISTINCT *, lower(trim(unnest(string_split(labels, ',')), ' ')) AS label
    FROM current_issues
)
SELECT
    label,
    count(*) AS total_issues,
    count(DISTINCT repo_id) AS total_repos,
    count(closed_at) AS closed_issues,
    avg(date_diff('hour', created_at, closed_at)) AS avg_hours_to_close
FROM bridge
WHERE label <> ''
GROUP BY label
