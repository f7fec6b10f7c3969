-- uses: current_items
WITH open_items AS (
    SELECT
        *,
        DATE '2025-06-30' - created_at::DATE AS age_days,
        DATE '2025-06-30' - ifnull(updated_at, created_at)::DATE AS idle_days
    FROM current_items
    WHERE created_at IS NOT NULL AND closed_at IS NULL AND merged_at IS NULL
)
SELECT
    repo_id,
    item_kind,
    count(*) AS open_items,
    count(*) FILTER (age_days < 30) AS under_30_days,
    count(*) FILTER (age_days BETWEEN 30 AND 179) AS from_30_to_179_days,
    count(*) FILTER (age_days >= 180) AS from_180_days,
    count(*) FILTER (idle_days >= 90) AS idle_items,
    first(item_id ORDER BY created_at, item_id) AS oldest_item_id,
    first(age_days ORDER BY created_at, item_id) AS oldest_age_days
FROM open_items
GROUP BY repo_id, item_kind
