WITH activity AS (
    SELECT
        author_login,
        committed_at,
        date_trunc('month', min(committed_at) OVER (PARTITION BY author_login))::TIMESTAMP
            AS cohort_month
    FROM raw_commits
    WHERE committed_at IS NOT NULL AND NOT ends_with(author_login, '[bot]')
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT author_login) AS cohort_size FROM activity GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, committed_at) AS months_since,
    count(DISTINCT author_login) AS active_authors,
    cohort_size,
    active_authors / cohort_size AS retention
FROM activity
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
