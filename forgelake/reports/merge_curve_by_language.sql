-- uses: current_pull_requests
-- uses: current_repos
WITH ages AS (
    SELECT
        language AS primary_language,
        coalesce(merged_at, closed_at, pr.ingested_at)::DATE - pr.created_at::DATE AS age_days,
        count(merged_at) AS merged,
        count(closed_at) FILTER (merged_at IS NULL) AS declined,
        count(*) - merged - declined AS still_open
    FROM current_pull_requests AS pr
    LEFT JOIN current_repos USING (repo_id)
    WHERE age_days >= 0
    GROUP BY primary_language, age_days
),
at_risk AS (
    SELECT *, (
        SELECT sum(merged + declined + still_open)::BIGINT FROM ages AS older
        WHERE older.primary_language IS NOT DISTINCT FROM ages.primary_language
            AND older.age_days >= ages.age_days
    ) AS waiting
    FROM ages
),
steps AS (
    SELECT *, (
        SELECT ifnull(product(1 - (merged + declined) / waiting), 1) FROM at_risk AS younger
        WHERE younger.primary_language IS NOT DISTINCT FROM at_risk.primary_language
            AND younger.age_days < at_risk.age_days
    ) * merged / waiting AS step
    FROM at_risk
)
SELECT
    * EXCLUDE (step),
    sum(step) OVER (PARTITION BY primary_language ORDER BY age_days) AS merged_share
FROM steps
