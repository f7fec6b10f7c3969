-- uses: fetched_records
WITH declared_keys AS (
    SELECT entity, unnest(string_split(names, ' ')) AS json_key, TRUE AS listed
    FROM (
        VALUES
            ('repos', 'id full_name owner name description language created_at updated_at topics'),
            ('repos', 'stargazers_count forks_count watchers_count open_issues_count'),
            ('commits', 'sha author commit'),
            ('pull_requests', 'id number title state user created_at updated_at closed_at'),
            ('pull_requests', 'merged_at comments review_comments commits'),
            ('pull_requests', 'additions deletions changed_files'),
            ('issues', 'id number title state user created_at updated_at closed_at'),
            ('issues', 'comments labels pull_request'),
            ('contributors', 'type login name contributions')
    ) AS lists (entity, names)
),
found_keys AS (
    SELECT entity, doc, unnest(json_keys(doc)) AS json_key FROM fetched_records
)
SELECT
    entity,
    json_key,
    count(listed) > 0 AS declared,
    count(doc) AS records_with_key,
    count(*) FILTER (json_type(doc, '/' || json_key) = 'NULL') AS null_values,
    count(doc) / nullif(any_value(records), 0) AS present_share
FROM found_keys
FULL JOIN declared_keys USING (entity, json_key)
LEFT JOIN (SELECT entity, count(doc) AS records FROM fetched_records GROUP BY entity) USING (entity)
GROUP BY entity, json_key
