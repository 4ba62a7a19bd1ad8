WITH archived AS (
    SELECT 'vehicle_positions' AS feed_type, base64url, date, count(*) AS n FROM vehicle_positions GROUP BY 2, 3
    UNION ALL SELECT 'trip_updates', base64url, date, count(*) FROM trip_updates GROUP BY 2, 3
    UNION ALL SELECT 'service_alerts', base64url, date, count(*) FROM service_alerts GROUP BY 2, 3
),
current_feeds AS (
    SELECT DISTINCT agency_id, feed_type, base64url, DATE '2026-03-10' AS date
    FROM feed_inventory
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY agency_id, system_id, feed_type)
),
located AS (
    SELECT agency_id, count(DISTINCT (timestamp, vehicle_id)) AS locations
    FROM current_feeds JOIN vehicle_positions USING (base64url, date)
    WHERE feed_type = 'vehicle_positions'
    GROUP BY agency_id
)
SELECT agency_id, count(*) AS feeds_wanted, count(n) AS feeds_landed,
    coalesce(sum(n) FILTER (feed_type = 'vehicle_positions'), 0)::BIGINT AS position_rows,
    coalesce(sum(n) FILTER (feed_type = 'trip_updates'), 0)::BIGINT AS trip_update_rows,
    coalesce(sum(n) FILTER (feed_type = 'service_alerts'), 0)::BIGINT AS alert_rows,
    coalesce(max(locations), 0) AS location_rows
FROM current_feeds
LEFT JOIN archived USING (feed_type, base64url, date)
LEFT JOIN located USING (agency_id)
GROUP BY agency_id
