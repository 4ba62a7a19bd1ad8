WITH systems AS (
    SELECT agency_id, system_id, min(entry_no) AS entry_no, first(agency_name ORDER BY entry_no) AS agency_name,
        first(system_name ORDER BY entry_no) AS system_name, count(DISTINCT feed_type) AS feed_count,
        min(date_min) AS date_min, max(date_max) AS date_max
    FROM feed_inventory
    GROUP BY 1, 2
)
SELECT agency_id, system_id, agency_id || '/' || system_id AS selector,
    coalesce(nullif(system_name, ''), system_id) AS name, feed_count, date_min, date_max
FROM systems
WHERE system_id IS NOT NULL
UNION ALL
SELECT agency_id, NULL, agency_id, arg_min(agency_name, entry_no), sum(feed_count)::BIGINT, min(date_min),
    max(date_max)
FROM systems
GROUP BY agency_id
ORDER BY agency_id, system_id NULLS FIRST
