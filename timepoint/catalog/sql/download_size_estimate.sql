WITH selected AS (
    SELECT r.request_id, i.*,
        coalesce(r.start_date, min(date_min) OVER (PARTITION BY request_id)) AS start_date,
        coalesce(r.end_date, max(date_max) OVER (PARTITION BY request_id)) AS end_date
    FROM feed_requests r
    JOIN feed_inventory i ON i.agency_id = split_part(selector, '/', 1)
    WHERE strpos(selector, '/') = 0 OR i.system_id = substr(selector, strpos(selector, '/') + 1)
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY request_id, system_id, i.feed_type)
),
sized AS (
    SELECT *, floor(total_bytes / greatest(date_max - date_min + 1, 1))::BIGINT AS bytes_per_day,
        bytes_per_day * (end_date - start_date + 1) AS estimated_bytes
    FROM selected
),
totalled AS (SELECT *, (sum(estimated_bytes) OVER (PARTITION BY request_id))::BIGINT AS request_bytes FROM sized),
labels AS (
    SELECT size, CASE
        WHEN size >= 1e9 THEN printf('%.1f GB', size / 1e9)
        WHEN size >= 1e6 THEN printf('%.1f MB', size / 1e6)
        WHEN size >= 1e3 THEN printf('%.1f KB', size / 1e3)
        ELSE size || ' B' END AS label
    FROM (SELECT estimated_bytes AS size FROM totalled UNION SELECT request_bytes FROM totalled)
)
SELECT request_id, system_id, feed_type, base64url AS feed_base64, bytes_per_day, estimated_bytes,
    one.label AS size_label, request_bytes, total.label AS request_label
FROM totalled
JOIN labels one ON one.size = estimated_bytes
JOIN labels total ON total.size = request_bytes
ORDER BY request_id, coalesce(system_id, 'default') || ':' || feed_type, system_id NULLS FIRST
