SELECT
    contributor_type,
    count(*) AS row_count,
    ifnull(sum(contributions), 0)::BIGINT AS total_contributions
FROM raw_contributors
GROUP BY ALL
