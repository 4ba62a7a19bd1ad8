-- Leaves out: row_id
SELECT make_timestamp(timestamp * 1000000) AS event_timestamp, vehicle_id, count(*) AS ping_count,
    count(DISTINCT base64url) AS feed_count, count(DISTINCT trip_id) AS trip_count,
    count(DISTINCT feed_timestamp) AS snapshot_count,
    CASE WHEN timestamp IS NULL OR vehicle_id IS NULL THEN 'null_key'
        WHEN feed_count > 1 THEN 'several_feeds'
        WHEN trip_count > 1 THEN 'several_trips'
        WHEN snapshot_count > 1 THEN 'republished'
        ELSE 'same_snapshot' END AS kind
FROM vehicle_positions
GROUP BY timestamp, vehicle_id
HAVING count(*) > 1
