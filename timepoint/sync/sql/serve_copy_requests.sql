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
wanted AS (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date FROM selected),
judged AS (
    SELECT request_id, entry_no, n,
        CASE WHEN file_path IS NOT NULL THEN 'skipped' WHEN n IS NULL THEN 'failed'
            WHEN row_number() OVER queue = 1 THEN 'downloaded' ELSE 'skipped' END AS status
    FROM wanted
    LEFT JOIN archived USING (feed_type, base64url, date)
    LEFT JOIN local_files
        ON file_path = feed_type || '/date=' || date || '/base64url=' || base64url || '/data.parquet'
    WINDOW queue AS (
        PARTITION BY feed_type, base64url, date
        ORDER BY request_id, coalesce(system_id, 'default') || ':' || feed_type, system_id NULLS FIRST
    )
)
SELECT request_id, system_id, feed_type,
    floor(total_bytes / greatest(date_max - date_min + 1, 1))::BIGINT * (end_date - start_date + 1) AS estimated_bytes,
    count(*) FILTER (status = 'downloaded') AS downloaded, count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'failed') AS failed,
    coalesce(sum(n) FILTER (status = 'downloaded'), 0)::BIGINT AS rows_copied
FROM selected LEFT JOIN judged USING (request_id, entry_no)
GROUP BY ALL
