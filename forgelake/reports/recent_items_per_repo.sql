-- uses: current_items
SELECT
    item_kind,
    item_id,
    repo_id,
    item_number,
    state,
    updated_at,
    row_number() OVER (
        PARTITION BY repo_id, item_kind ORDER BY updated_at DESC NULLS LAST, item_id DESC
    ) AS recency_rank
FROM current_items
QUALIFY recency_rank <= 500
