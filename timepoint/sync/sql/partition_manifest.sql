WITH selected AS (
    SELECT r.request_id, i.*,
        coalesce(r.start_date, min(date_min) OVER (PARTITION BY request_id)) AS start_date,
        coalesce(r.end_date, max(date_max) OVER (PARTITION BY request_id)) AS end_date
    FROM feed_requests r
    JOIN feed_inventory i ON i.agency_id = split_part(selector, '/', 1)
    WHERE strpos(selector, '/') = 0 OR i.system_id = substr(selector, strpos(selector, '/') + 1)
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY request_id, system_id, i.feed_type)
),
wanted AS (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date FROM selected)
SELECT request_id, system_id, feed_type, date AS partition_date, base64url AS feed_base64,
    feed_type || '/date=' || date || '/base64url=' || base64url || '/data.parquet' AS path,
    path NOT IN (SELECT file_path FROM local_files) AS is_missing
FROM wanted
