-- uses: archived_events
-- uses: current_commits
-- uses: current_pull_requests
-- uses: current_issues
WITH events AS (
    SELECT *
    FROM archived_events
    WHERE repo_id NOTNULL AND happened_at NOTNULL AND repo_name IN (FROM tracked_repos)
),
records AS (
    SELECT *, 'commits' AS entity, unnest(doc -> '$.payload.commits[*]') AS record
    FROM events WHERE event_type = 'PushEvent'
    UNION ALL
    SELECT *, 'pull_requests', doc -> '$.payload.pull_request'
    FROM events WHERE event_type = 'PullRequestEvent'
    UNION ALL
    SELECT *, 'issues', doc -> '$.payload.issue'
    FROM events
    WHERE event_type = 'IssuesEvent' AND NOT json_exists(doc, '$.payload.issue.pull_request')
),
archived AS (
    SELECT DISTINCT ON (entity, record_key)
        entity,
        if(entity = 'commits', repo_id || ' ' || (record ->> '$.sha'), record ->> '$.id')
            AS record_key,
        {
            'repo_id': repo_id,
            'began': try_cast(
                record ->> if(entity = 'commits', '$.commit.author.date', '$.created_at')
                AS TIMESTAMPTZ
            ) AT TIME ZONE 'UTC',
            'updated': try_cast(record ->> '$.updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
            'closed': try_cast(record ->> '$.closed_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        } AS theirs
    FROM records
    WHERE record_key NOTNULL AND (entity = 'commits' OR (record ->> '$.number') NOTNULL)
    ORDER BY entity, record_key, happened_at DESC, event_id DESC
),
own AS (
    SELECT entity, record_key, struct_pack(repo_id, began, updated, closed) AS ours
    FROM (
        SELECT 'issues', issue_id::VARCHAR, repo_id, created_at, updated_at, closed_at
        FROM current_issues
        UNION ALL
        SELECT 'pull_requests', pr_id::VARCHAR, repo_id, created_at, updated_at, closed_at
        FROM current_pull_requests
        UNION ALL
        SELECT 'commits', repo_id || ' ' || sha, repo_id, committed_at, NULL, NULL
        FROM current_commits
    ) AS latest (entity, record_key, repo_id, began, updated, closed)
),
merged AS (
    SELECT
        entity,
        CASE
            WHEN ours ISNULL THEN 'added'
            WHEN theirs ISNULL THEN 'unarchived'
            WHEN entity <> 'commits' AND theirs.updated > ifnull(ours.updated, '-infinity')
                THEN 'replaced'
            ELSE 'kept'
        END AS origin,
        unnest(if(origin IN ('added', 'replaced'), theirs, ours))
    FROM own
    FULL JOIN archived USING (entity, record_key)
)
SELECT
    entity,
    repo_id,
    count(*) FILTER (origin = 'added') AS added,
    count(*) FILTER (origin = 'replaced') AS replaced,
    count(*) FILTER (origin = 'kept') AS kept,
    count(*) FILTER (origin = 'unarchived') AS unarchived,
    count(*) AS total_records,
    count(closed) FILTER (entity <> 'commits') AS closed_records,
    min(began) AS earliest_at
FROM merged
GROUP BY entity, repo_id
