-- uses: tested_values
-- uses: dq_not_null
-- uses: dq_unique
-- uses: dq_accepted_values
-- uses: dq_relationships
-- uses: dq_merged_after_created
WITH found AS (
    SELECT model, column_name, 'not_null' AS rule, failing_rows AS weight FROM dq_not_null
    UNION ALL SELECT model, column_name, 'unique', 1 FROM dq_unique
    UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM dq_accepted_values
    UNION ALL SELECT model, 'repo_id', 'relationships', orphan_rows FROM dq_relationships
    UNION ALL
    SELECT 'fct_pull_requests', 'pr_merged_at', 'merged_after_created', 1
    FROM dq_merged_after_created
)
SELECT model, column_name, rule, ifnull(sum(weight), 0)::BIGINT AS failures, failures = 0 AS passed
FROM (SELECT DISTINCT model, column_name, rule FROM tested_values)
LEFT JOIN found USING (model, column_name, rule)
GROUP BY model, column_name, rule
