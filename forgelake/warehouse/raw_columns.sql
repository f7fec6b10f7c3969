-- The name, place and type of every column of the raw tables.
SELECT 'raw_repos' AS source, row_number() OVER () AS ordinal, column_name, column_type
FROM (DESCRIBE raw_repos)
UNION ALL
SELECT 'raw_commits', row_number() OVER (), column_name, column_type
FROM (DESCRIBE raw_commits)
UNION ALL
SELECT 'raw_pull_requests', row_number() OVER (), column_name, column_type
FROM (DESCRIBE raw_pull_requests)
UNION ALL
SELECT 'raw_issues', row_number() OVER (), column_name, column_type
FROM (DESCRIBE raw_issues)
UNION ALL
SELECT 'raw_contributors', row_number() OVER (), column_name, column_type
FROM (DESCRIBE raw_contributors)
