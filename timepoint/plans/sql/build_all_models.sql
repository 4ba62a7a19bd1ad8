WITH positions AS (SELECT count(*) AS n FROM vehicle_positions),
counts (model, row_count, column_count) AS (
    SELECT 'stg_vehicle_positions', n, 27 FROM positions
    UNION ALL SELECT 'stg_trip_updates', count(*), 25 FROM trip_updates
    UNION ALL SELECT 'stg_service_alerts', count(*), 21 FROM service_alerts
    UNION ALL SELECT 'stg_available_feeds', count(*), 13 FROM feed_inventory
    UNION ALL SELECT 'int_tides_vehicle_locations', n, 22 FROM positions
    UNION ALL SELECT 'fct_tides_vehicle_locations_quality', n, 26 FROM positions
    UNION ALL SELECT 'fct_tides_vehicle_locations', count(*), 22
        FROM (SELECT DISTINCT timestamp, vehicle_id FROM vehicle_positions)
    UNION ALL SELECT 'feed_summary', count(*), 10
        FROM (SELECT DISTINCT feed_url, floor(feed_timestamp / 86400) FROM vehicle_positions)
    UNION ALL SELECT 'vehicle_activity', count(vehicle_id), 14
        FROM (SELECT DISTINCT vehicle_id, vehicle_label, route_id, floor(feed_timestamp / 3600)
              FROM vehicle_positions)
)
SELECT model, CASE WHEN model = 'stg_available_feeds' THEN 'table' ELSE 'view' END AS "materialized",
    row_count, column_count::BIGINT AS column_count
FROM counts
