-- uses: archived_events
WITH checked AS (
    SELECT
        *,
        event_id NOTNULL AND event_type NOTNULL AND repo_id NOTNULL AND repo_name NOTNULL
            AND happened_at NOTNULL AS is_event,
        if(event_type = 'IssuesEvent', doc -> '$.payload.issue', doc -> '$.payload.pull_request')
            AS item
    FROM archived_events
),
judged AS (
    SELECT
        file_name,
        CASE
            WHEN doc ISNULL THEN 'bad_json'
            WHEN NOT is_event THEN 'missing_key'
            WHEN line_id > min(line_id) OVER (PARTITION BY is_event, event_id) THEN 'repeated'
            WHEN event_type = 'PushEvent' THEN if(
                json_type(doc, '$.payload.commits') = 'ARRAY'
                    AND list_count(doc ->> '$.payload.commits[*].sha')
                        = json_array_length(doc, '$.payload.commits'),
                'intact',
                'incomplete'
            )
            WHEN event_type NOT IN ('PullRequestEvent', 'IssuesEvent') THEN 'other_type'
            WHEN (item ->> '$.id') ISNULL OR (item ->> '$.number') ISNULL THEN 'incomplete'
            ELSE 'intact'
        END AS verdict
    FROM checked
)
SELECT
    file_name,
    count(*) AS total_lines,
    count(*) FILTER (verdict = 'bad_json') AS bad_json,
    count(*) FILTER (verdict = 'missing_key') AS missing_key,
    count(*) FILTER (verdict = 'repeated') AS repeated,
    count(*) FILTER (verdict = 'other_type') AS other_type,
    count(*) FILTER (verdict = 'incomplete') AS incomplete,
    count(*) FILTER (verdict = 'intact') AS intact
FROM judged
GROUP BY file_name
