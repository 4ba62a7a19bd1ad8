WITH selected AS (
    SELECT r.request_id, i.*,
        coalesce(r.start_date, min(date_min) OVER (PARTITION BY request_id)) AS start_date,
        coalesce(r.end_date, max(date_max) OVER (PARTITION BY request_id)) AS end_date
    FROM feed_requests r
    JOIN feed_inventory i ON i.agency_id = split_part(selector, '/', 1)
    WHERE strpos(selector, '/') = 0 OR i.system_id = substr(selector, strpos(selector, '/') + 1)
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY request_id, system_id, i.feed_type)
),
archived AS (
    SELECT 'vehicle_positions' AS feed_type, base64url, date, count(*) AS n FROM vehicle_positions GROUP BY 2, 3
    UNION ALL SELECT 'trip_updates', base64url, date, count(*) FROM trip_updates GROUP BY 2, 3
    UNION ALL SELECT 'service_alerts', base64url, date, count(*) FROM service_alerts GROUP BY 2, 3
),
wanted AS (
    SELECT DISTINCT feed_type, base64url,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
    FROM selected
)
SELECT feed_type, base64url AS feed_base64, date AS partition_date,
    feed_type || '/date=' || date || '/base64url=' || base64url || '/data.parquet' AS path,
    CASE WHEN file_path IS NOT NULL THEN 'skipped' WHEN n > 0 THEN 'downloaded' ELSE 'failed' END AS status,
    CASE WHEN status = 'downloaded' THEN n ELSE 0 END AS rows_copied
FROM wanted
LEFT JOIN archived USING (feed_type, base64url, date)
LEFT JOIN local_files
    ON file_path = feed_type || '/date=' || date || '/base64url=' || base64url || '/data.parquet'
