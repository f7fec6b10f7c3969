-- uses: current_commits
-- uses: current_items
SELECT repo_id, record_kind, anomaly, count(*) AS records
FROM (
    SELECT repo_id, 'commit' AS record_kind, 'undated' AS anomaly
    FROM current_commits WHERE committed_at IS NULL
    UNION ALL SELECT repo_id, 'commit', 'clock_unset'
    FROM current_commits WHERE year(committed_at) < 1980
    UNION ALL SELECT repo_id, 'commit', 'dated_after_landing'
    FROM current_commits WHERE committed_at > ingested_at
    UNION ALL SELECT repo_id, item_kind, 'undated'
    FROM current_items WHERE created_at IS NULL
    UNION ALL SELECT repo_id, item_kind, 'dated_after_landing'
    FROM current_items WHERE created_at > ingested_at
    UNION ALL SELECT repo_id, item_kind, 'resolved_before_opened'
    FROM current_items WHERE closed_at < created_at OR merged_at < created_at
    UNION ALL SELECT repo_id, item_kind, 'merged_but_not_closed'
    FROM current_items WHERE merged_at IS NOT NULL AND closed_at IS NULL
    UNION ALL SELECT repo_id, item_kind, 'open_with_closing_time'
    FROM current_items WHERE state = 'open' AND closed_at IS NOT NULL
    UNION ALL SELECT repo_id, item_kind, 'closed_without_closing_time'
    FROM current_items WHERE state = 'closed' AND closed_at IS NULL
)
GROUP BY ALL
