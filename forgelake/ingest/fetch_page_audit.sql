-- uses: fetched_records
WITH pages AS (
    SELECT
        entity,
        requested_name,
        page,
        count(DISTINCT coalesce(
            doc ->> '$.sha', doc ->> '$.id', doc ->> '$.login', md5(ifnull(payload, ''))
        )) AS size,
        max(page) OVER (PARTITION BY entity, requested_name) AS last_page
    FROM fetched_records
    WHERE entity <> 'repos'
    GROUP BY entity, requested_name, page
)
SELECT
    entity,
    requested_name,
    sum(size)::BIGINT AS records,
    last_page,
    greatest(last_page, 0) - count(*) FILTER (page > 0) AS missing_pages,
    count(*) FILTER (page < last_page AND size < 100) AS short_pages,
    max(size) FILTER (page = last_page) AS last_page_records,
    CASE
        WHEN missing_pages > 0 OR short_pages > 0 THEN 'gaps'
        WHEN last_page_records >= 100 THEN 'open_ended'
        ELSE 'complete'
    END AS status
FROM pages
GROUP BY entity, requested_name, last_page
