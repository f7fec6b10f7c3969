-- uses: landed_repos
WITH sightings AS (
    SELECT DISTINCT ON (repo_id, ingested_at) *, [full_name, language, topics] AS watched
    FROM (FROM raw_repos UNION ALL BY NAME FROM landed_repos)
    ORDER BY repo_id, ingested_at, record_id DESC NULLS LAST
),
changes AS (
    SELECT *
    FROM sightings
    QUALIFY watched IS DISTINCT FROM lag(watched) OVER (PARTITION BY repo_id ORDER BY ingested_at)
)
SELECT
    repo_id,
    ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY repo_id ORDER BY ingested_at) AS valid_to,
    valid_to IS NULL AS is_current,
    full_name,
    language,
    topics
FROM changes
